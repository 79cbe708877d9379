WITH steps AS (
    SELECT export_date, lag(export_date) OVER (ORDER BY export_date) AS previous_date
    FROM license_snapshots GROUP BY 1 QUALIFY previous_date IS NOT NULL
),
states AS (
    SELECT export_date AS day, license_id, list_sort(list(row(${license_column_list}))) AS state
    FROM (${clean_license_snapshots}) GROUP BY 1, 2
)
SELECT export_date, license_id, previous_date,
    CASE WHEN b.state IS NULL THEN 'added' WHEN a.state IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(len(b.state), 0) AS rows_before, coalesce(len(a.state), 0) AS rows_after
FROM (FROM steps JOIN states ON day = previous_date) b
FULL JOIN (FROM steps JOIN states ON day = export_date) a USING (export_date, previous_date, license_id)
WHERE a.state IS DISTINCT FROM b.state
