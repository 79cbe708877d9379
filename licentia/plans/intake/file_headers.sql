-- One row per finished file and field of its first non-empty line.
WITH lines AS (
    SELECT file_id, dataset, export_date, regexp_extract_all(
        ',' || nullif(regexp_extract(content, '[^\r\n]+'), ''), ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS fields
    FROM export_files WHERE file_name LIKE '%.csv'
),
fields AS (
    SELECT * EXCLUDE (fields), generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS field FROM lines
)
SELECT * EXCLUDE (field),
    if(field[1] = '"', replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), field) AS raw_header,
    ${normalized_header} AS column_name
FROM fields
