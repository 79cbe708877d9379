SELECT DISTINCT *, ${full_name_column}
FROM (SELECT ${tidy_owner_columns} FROM owner_export)
