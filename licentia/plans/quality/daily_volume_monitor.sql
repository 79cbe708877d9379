WITH counts AS (
    SELECT 'licenses' AS dataset, export_date, count(*) AS n FROM license_snapshots GROUP BY 2
    UNION ALL
    SELECT 'owners', export_date, count(*) FROM owner_snapshots GROUP BY 2
),
days AS (
    SELECT unnest(generate_series(min(export_date), max(export_date), INTERVAL 1 DAY))::DATE AS export_date
    FROM counts
),
volumes AS (
    SELECT dataset, export_date, coalesce(n, 0) AS row_count,
        (SELECT arg_max(p.n, p.export_date) FROM counts p WHERE p.dataset = d.dataset AND p.export_date < d.export_date)
            AS previous_count
    FROM (SELECT unnest(['licenses', 'owners']) AS dataset, export_date FROM days) d
    LEFT JOIN counts USING (dataset, export_date)
)
SELECT *,
    CASE WHEN row_count = 0 THEN 'missing'
        WHEN previous_count IS NULL THEN 'first'
        WHEN row_count < 0.9 * previous_count THEN 'shrunk'
        WHEN row_count > 1.1 * previous_count THEN 'grown'
        ELSE 'ok' END AS status
FROM volumes
