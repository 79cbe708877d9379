WITH days AS (
    SELECT export_date, row_number() OVER (ORDER BY export_date DESC) AS age FROM license_snapshots GROUP BY 1
),
licenses AS (SELECT * EXCLUDE (export_date) FROM (${clean_license_snapshots}) JOIN days USING (export_date))
SELECT l.license_id, ${filled_license_columns}
FROM licenses l
LEFT JOIN (SELECT * FROM licenses WHERE age = 2) r ON l.license_id = r.license_id
WHERE l.age = 1
