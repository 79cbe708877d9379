WITH licenses AS (${clean_licenses}),
positions AS (SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE license_export)),
variety AS (SELECT license_id, count(DISTINCT [COLUMNS(* EXCLUDE (license_id))]) FROM licenses GROUP BY 1),
differences AS (
    SELECT license_id, string_agg(column_name, ',' ORDER BY position) AS differing_columns
    FROM (FROM variety UNPIVOT (different FOR column_name IN (COLUMNS(* EXCLUDE (license_id)))))
    JOIN positions USING (column_name)
    WHERE different > 1 GROUP BY 1
)
SELECT license_id, count(*) AS versions, count(DISTINCT account_number) AS accounts, differing_columns
FROM licenses JOIN differences USING (license_id)
GROUP BY ALL
