WITH api AS (${paged_license_ingest}),
export AS (${clean_licenses}),
equal AS (SELECT * FROM api INTERSECT SELECT * FROM export),
counts AS (
    SELECT license_id, count(*) AS api_rows,
        (SELECT count(*) FROM export WHERE export.license_id = api.license_id) AS export_rows,
        (SELECT count(*) FROM equal WHERE equal.license_id = api.license_id) AS equal_rows
    FROM api GROUP BY license_id
)
SELECT *,
    CASE WHEN export_rows = 0 THEN 'api_only'
        WHEN api_rows = export_rows AND api_rows = equal_rows THEN 'same'
        ELSE 'different' END AS verdict
FROM counts
