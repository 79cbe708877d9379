-- Every line of every file, split with backslash escapes. The header has position 0.
SELECT file_id, generate_subscripts(lines, 1) - 1 AS position,
    list_transform(
        regexp_extract_all(',' || unnest(lines), ',((?:"(?:\\"|[^"]|"")*"?)?[^,]*)', 1),
        lambda field: nullif(if(field[1] = '"',
            regexp_replace(regexp_replace(field, '^"((?:\\"|[^"]|"")*)"?', '\1'), '[\\"]"', '"', 'g'), field), '')
    ) AS fields
FROM (
    SELECT file_id, list_filter(string_split_regex(content, '\r\n|\r|\n'), lambda line: trim(line, ' ') <> '') AS lines
    FROM export_files
)
