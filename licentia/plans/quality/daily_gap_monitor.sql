WITH cells AS (
    SELECT 'licenses' AS dataset, *
    FROM license_snapshots UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
    UNION ALL
    SELECT 'owners', *
    FROM owner_snapshots UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
),
counts AS (
    SELECT dataset, export_date, column_name, count(*) AS row_count,
        count(*) FILTER (value IS NULL OR trim(value, ' ') = '') AS gaps
    FROM cells GROUP BY ALL
),
compared AS (
    SELECT *,
        lag(gaps / row_count) OVER (PARTITION BY dataset, column_name ORDER BY export_date) * row_count AS expected_gaps
    FROM counts
)
SELECT *,
    CASE WHEN expected_gaps IS NULL THEN 'first'
        WHEN abs(gaps - expected_gaps) <= 3 * sqrt(gaps + expected_gaps) THEN 'ok'
        WHEN gaps > 1.5 * expected_gaps THEN 'emptier'
        WHEN 1.5 * gaps < expected_gaps THEN 'fuller'
        ELSE 'ok' END AS status
FROM compared
