SELECT * FROM (${typed_updates}) WHERE license_id IS NOT NULL AND (is_deleted OR account_number IS NOT NULL)
