SELECT raw.account_number, raw.legal_name, owner_first_name, owner_middle_initial, owner_last_name,
    raw.legal_entity_owner, raw.title
FROM (SELECT owner_export AS raw, ${tidy_owner_columns} FROM owner_export)
