SELECT DISTINCT *
FROM (SELECT ${typed_license_columns} FROM license_export)
WHERE account_number IS NOT NULL AND license_id IS NOT NULL
