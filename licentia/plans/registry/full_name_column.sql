trim(concat_ws(' ', concat_ws(', ', owner_last_name, owner_first_name), owner_middle_initial), ' ') AS full_name
