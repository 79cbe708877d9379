WITH split AS (${strict_csv_records})
SELECT f.file_id, f.file_name LIKE '%.csv' AS finished,
    count(r.position) AS records,
    count(*) FILTER (len(r.fields) < len(h.fields)) AS short_records,
    count(*) FILTER (len(r.fields) > len(h.fields)) AS long_records,
    count(*) FILTER (regexp_matches(array_to_string(r.fields, ''), '[\r\n]')) AS multiline_records,
    count(*) FILTER (contains(array_to_string(r.fields, ''), '"')) AS quote_records,
    min(r.position) FILTER (len(r.fields) <> len(h.fields)) AS first_ragged_record
FROM export_files f
LEFT JOIN split h ON h.file_id = f.file_id AND h.position = 0
LEFT JOIN split r ON r.file_id = f.file_id AND r.position > 0
GROUP BY 1, 2
