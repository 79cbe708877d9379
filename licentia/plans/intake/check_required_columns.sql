WITH headers AS (SELECT file_id, list(column_name) AS names FROM (${file_headers}) GROUP BY 1),
checked AS (
    SELECT file_id, dataset, export_date, coalesce(len(names), 0)::INTEGER AS column_count,
        list_filter(
            CASE dataset
                WHEN 'owners' THEN ['account_number', 'owner_last_name', 'owner_first_name', 'owner_middle_initial']
                WHEN 'licenses' THEN ['account_number', 'license_id']
                ELSE []
            END,
            lambda name: NOT list_contains(coalesce(names, []), name)) AS missing
    FROM export_files LEFT JOIN headers USING (file_id)
    WHERE file_name LIKE '%.csv'
)
SELECT * EXCLUDE (missing), coalesce(array_to_string(missing, ','), '') AS missing_columns, len(missing) = 0 AS passed
FROM checked
