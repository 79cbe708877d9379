SELECT license_id, account_number, trim(account_number, ' ') AS join_key FROM license_export
