WITH filled AS (
    SELECT DISTINCT 'owners' AS dataset, export_date FROM (${csv_scan_permissive})
    UNION ALL
    SELECT DISTINCT 'licenses', export_date FROM (${csv_scan_strict})
)
SELECT dataset, export_date, filled.dataset IS NOT NULL AS not_empty
FROM (SELECT DISTINCT export_date, unnest(['owners', 'licenses']) AS dataset FROM export_files)
LEFT JOIN filled USING (dataset, export_date)
