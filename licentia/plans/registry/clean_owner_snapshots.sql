SELECT DISTINCT *, ${full_name_column}
FROM (SELECT export_date, ${tidy_owner_columns} FROM owner_snapshots)
