WITH types AS (
    SELECT column_name, if(column_type = 'INTEGER', 'int', lower(column_type)) AS target_type
    FROM (DESCRIBE ${clean_licenses}) WHERE column_type <> 'VARCHAR'
),
both_forms AS (SELECT to_json(license_export) AS raw, ${typed_license_columns} FROM license_export),
cells AS (
    SELECT column_name, trim(raw ->> column_name, ' ') AS value, parsed
    FROM (SELECT raw, COLUMNS(* EXCLUDE (raw)) IS NOT NULL FROM both_forms)
    UNPIVOT (parsed FOR column_name IN (COLUMNS(* EXCLUDE (raw))))
),
tallies AS (SELECT *, count(*) AS times FROM cells GROUP BY ALL)
SELECT column_name, target_type,
    coalesce(sum(times) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(times) FILTER (value = ''), 0)::BIGINT AS blank_count,
    coalesce(sum(times) FILTER (parsed), 0)::BIGINT AS parsed_count,
    coalesce(sum(times) FILTER (value <> '' AND NOT parsed), 0)::BIGINT AS lost_count,
    first(value ORDER BY times DESC, value) FILTER (value <> '' AND NOT parsed) AS top_lost_value
FROM types LEFT JOIN tallies USING (column_name)
GROUP BY 1, 2
