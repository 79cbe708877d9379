WITH days AS (
    SELECT export_date, lead(export_date) OVER (ORDER BY export_date) AS next_date
    FROM (SELECT export_date FROM license_snapshots INTERSECT SELECT export_date FROM owner_snapshots)
),
reduced AS (
    SELECT export_date, next_date, account_number, license_id, legal_name, doing_business_as_name, ward,
        license_status, legal_entity_owner, title, full_name, count(*) AS copies
    FROM (${snapshot_backfill}) JOIN days USING (export_date)
    GROUP BY ALL
),
signed AS (
    SELECT * FROM reduced
    UNION ALL
    SELECT * REPLACE (next_date AS export_date, -copies AS copies) FROM reduced WHERE next_date IS NOT NULL
)
SELECT * EXCLUDE (next_date, copies), sum(copies)::BIGINT AS delta
FROM signed
GROUP BY ALL HAVING delta <> 0
