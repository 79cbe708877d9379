-- A select list: the seven owner columns from a map called record.
record['account_number'] AS account_number,
record['legal_name'] AS legal_name,
record['owner_first_name'] AS owner_first_name,
record['owner_middle_initial'] AS owner_middle_initial,
record['owner_last_name'] AS owner_last_name,
record['legal_entity_owner'] AS legal_entity_owner,
record['title'] AS title
