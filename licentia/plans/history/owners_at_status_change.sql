WITH events AS (
    SELECT DISTINCT license_id, account_number, license_status, license_status_change_date,
        (SELECT max(o.export_date) FROM owner_snapshots o WHERE o.export_date <= license_status_change_date)
            AS owner_export_date
    FROM (${clean_license_snapshots}) WHERE license_status IS NOT NULL
)
SELECT DISTINCT e.*, o.full_name
FROM events e
LEFT JOIN (${clean_owner_snapshots}) o
    ON o.export_date = e.owner_export_date AND o.account_number = e.account_number AND o.full_name <> ''
WHERE e.owner_export_date IS NOT NULL
