-- A select list: the merged dataset's columns, from licenses l and owners o.
l.account_number, coalesce(l.legal_name, o.legal_name) AS legal_name, l.* EXCLUDE (account_number, legal_name),
o.owner_first_name, o.owner_middle_initial, o.owner_last_name, o.legal_entity_owner, o.title, o.full_name
