-- Every record of every file, split with quoted line breaks and doubled quotes. The header has position 0.
SELECT file_id, generate_subscripts(records, 1) - 1 AS position,
    list_transform(
        regexp_extract_all(',' || unnest(records), ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda field: nullif(
            if(field[1] = '"', replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), field), '')
    ) AS fields
FROM (
    SELECT file_id, list_filter(
        regexp_extract_all(content, '(?:"(?:[^"]|"")*"?)?[^,\r\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\r\n]*)*'),
        lambda record: record <> '') AS records
    FROM export_files
)
