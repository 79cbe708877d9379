-- The data records of the finished files in split, each as a map from column name to value.
WITH headers AS (
    SELECT file_id, list_transform(fields, lambda raw_header: ${normalized_header}) AS names
    FROM split WHERE position = 0
)
SELECT file_id, dataset, export_date,
    bool_or(len(fields) <> len(names)) OVER (PARTITION BY file_id) AS malformed,
    map_from_entries(list_transform(list_distinct(names), lambda name: (name, fields[list_position(names, name)])))
        AS record
FROM split JOIN headers USING (file_id) JOIN export_files USING (file_id)
WHERE position > 0 AND file_name LIKE '%.csv'
