SELECT dataset, export_date, position, raw_header, column_name, count(*) AS files, bool_or(uses > 1) AS collides
FROM (SELECT *, count(*) OVER (PARTITION BY file_id, column_name) AS uses FROM (${file_headers}))
GROUP BY ALL
