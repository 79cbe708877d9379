WITH stages AS (
    SELECT export_date, 'raw' AS stage, account_number, license_id FROM license_snapshots
    UNION ALL SELECT export_date, 'cleaned', account_number, license_id::VARCHAR FROM (${clean_license_snapshots})
    UNION ALL SELECT export_date, 'merged', account_number, license_id::VARCHAR FROM (${snapshot_backfill})
),
cells AS (FROM stages UNPIVOT INCLUDE NULLS (value FOR column_name IN (account_number, license_id))),
expected AS (
    SELECT *, unnest(['account_number', 'license_id']) AS column_name
    FROM (SELECT DISTINCT export_date, unnest(['raw', 'cleaned', 'merged']) AS stage FROM license_snapshots)
)
SELECT export_date, stage, column_name, count(cells.stage) AS row_count, row_count - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count, null_count = 0 AS passed
FROM expected LEFT JOIN cells USING (export_date, stage, column_name)
GROUP BY 1, 2, 3
