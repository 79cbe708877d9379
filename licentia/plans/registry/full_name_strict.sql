SELECT account_number, owner_last_name, owner_first_name, owner_middle_initial,
    trim(owner_last_name || ',' || owner_first_name || ' ' || owner_middle_initial, ' ') AS full_name
FROM (SELECT ${tidy_owner_columns} FROM owner_export)
