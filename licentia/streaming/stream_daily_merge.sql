SELECT export_date, account_number, license_id, legal_name, license_status, date_issued, title, full_name
FROM (${snapshot_backfill})
