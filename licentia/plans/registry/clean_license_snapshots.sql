SELECT DISTINCT *
FROM (SELECT export_date, ${typed_license_columns} FROM license_snapshots)
WHERE account_number IS NOT NULL AND license_id IS NOT NULL
