SELECT account_number, owner_last_name, owner_first_name, owner_middle_initial, ${full_name_column}
FROM (SELECT ${tidy_owner_columns} FROM owner_export)
