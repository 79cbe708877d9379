-- A select list: the seven owner columns, trimmed, with personal names in title case.
trim(account_number, ' ') AS account_number,
trim(legal_name, ' ') AS legal_name,
array_to_string(list_transform(string_split(trim(owner_first_name, ' '), ' '),
    lambda word: upper(word[1]) || lower(word[2:])), ' ') AS owner_first_name,
array_to_string(list_transform(string_split(trim(owner_middle_initial, ' '), ' '),
    lambda word: upper(word[1]) || lower(word[2:])), ' ') AS owner_middle_initial,
array_to_string(list_transform(string_split(trim(owner_last_name, ' '), ' '),
    lambda word: upper(word[1]) || lower(word[2:])), ' ') AS owner_last_name,
trim(legal_entity_owner, ' ') AS legal_entity_owner,
trim(title, ' ') AS title
