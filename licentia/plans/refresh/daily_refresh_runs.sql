WITH ${daily_datasets},
counts AS (
    SELECT export_date,
        (SELECT count(*) FROM day_owners WHERE export_date = run.export_date) AS owner_rows,
        (SELECT count(*) FROM day_licenses WHERE export_date = run.export_date) AS license_rows,
        (SELECT count(*) FROM day_merged WHERE export_date = run.export_date) AS merged_rows,
        (SELECT count(*) FROM day_merged WHERE export_date = run.export_date AND full_name IS NULL) AS unmatched_rows,
        (SELECT count(DISTINCT nullif(column_name, 'full_name')) + 1 FROM day_headers
            WHERE export_date = run.export_date AND dataset IN ('owners', 'licenses'))::INTEGER AS merged_columns
    FROM day_outcomes run WHERE outcome IN ('ok', 'empty_dataset')
)
SELECT * FROM day_outcomes LEFT JOIN counts USING (export_date)
