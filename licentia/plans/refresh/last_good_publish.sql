WITH ${daily_datasets}
SELECT export_date, account_number, license_id, doing_business_as_name, ward, date_issued, license_status, title,
    full_name
FROM day_merged
WHERE export_date = (SELECT max(export_date) FROM day_outcomes WHERE outcome = 'ok')
