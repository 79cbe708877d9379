WITH cells AS (
    SELECT export_date, unnest(map_keys(record)) AS column_name, unnest(map_values(record)) AS value
    FROM (${downloaded_owners})
    UNION ALL
    SELECT export_date, column_name, NULL FROM (${file_headers}) WHERE dataset = 'owners'
),
kinds AS (SELECT *, regexp_full_match(value, '[+-]?[0-9]+') AS whole FROM cells)
SELECT export_date, column_name,
    CASE count(value)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(value AS INTEGER)) FILTER (whole) THEN 'int'
        WHEN count(try_cast(value AS BIGINT)) FILTER (whole) THEN 'bigint'
        WHEN count(try_cast(value AS DECIMAL(38, 0))) FILTER (whole) THEN 'decimal'
        WHEN count(try_cast(value AS DOUBLE)) FILTER (NOT regexp_matches(value, '[_\t]')) THEN 'double'
        WHEN count(try_cast(value AS DATE)) FILTER (regexp_full_match(value, '\d{4}-\d\d-\d\d')) THEN 'date'
        WHEN count(try_cast(value AS TIMESTAMP)) FILTER (regexp_full_match(value, '\d{4}-\d\d-\d\d([T ]\S+)?'))
            THEN 'timestamp'
        WHEN count(value) FILTER (lower(value) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS value_count
FROM kinds
GROUP BY export_date, column_name
