WITH types AS (SELECT column_name, column_type FROM (DESCRIBE ${clean_licenses}) WHERE column_type <> 'VARCHAR'),
both_forms AS (SELECT to_json(license_export) AS raw, ${typed_license_columns} FROM license_export),
cells AS (
    SELECT column_name, trim(raw ->> column_name, ' ') AS value, parsed
    FROM (SELECT raw, COLUMNS(* EXCLUDE (raw)) IS NOT NULL FROM both_forms)
    UNPIVOT (parsed FOR column_name IN (COLUMNS(* EXCLUDE (raw))))
),
lost AS (
    SELECT column_name, value, count(*) AS row_count,
        CASE column_type
            WHEN 'DATE' THEN CASE
                WHEN regexp_full_match(value, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d( [AP]M)?') THEN 'time_of_day'
                WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d') THEN 'year_first'
                WHEN regexp_full_match(value, '\d\d/\d\d/\d{4}') THEN 'day_first'
                WHEN regexp_full_match(value, '\d\d/\d\d/\d\d') THEN 'short_year'
                WHEN regexp_full_match(value, '\d\d?/\d\d?/\d{4}') THEN 'unpadded' END
            WHEN 'INTEGER' THEN CASE
                WHEN regexp_full_match(value, '[+-]?\d+\.0+') THEN 'zero_fraction'
                WHEN regexp_full_match(value, '[+-]?\d{1,3}(,\d{3}){1,3}') THEN 'thousands' END
            ELSE if(regexp_full_match(value, '[+-]?\d+,\d+'), 'decimal_comma', NULL)
        END AS form
    FROM cells JOIN types USING (column_name)
    WHERE value <> '' AND NOT parsed
    GROUP BY column_name, column_type, value
),
read AS (
    SELECT *,
        CASE form
            WHEN 'time_of_day' THEN strftime(try_strptime(value[:10], '%m/%d/%Y'), '%m/%d/%Y')
            WHEN 'year_first' THEN strftime(try_strptime(value, '%Y-%m-%d'), '%m/%d/%Y')
            WHEN 'day_first' THEN strftime(try_strptime(value, '%d/%m/%Y'), '%m/%d/%Y')
            WHEN 'short_year' THEN strftime(try_strptime(value[:6] || '20' || value[7:], '%m/%d/%Y'), '%m/%d/%Y')
            WHEN 'unpadded' THEN strftime(try_strptime(value, '%m/%d/%Y'), '%m/%d/%Y')
            WHEN 'zero_fraction' THEN if(try_cast(value AS INTEGER) IS NULL, NULL, split_part(value, '.', 1))
            WHEN 'thousands'
                THEN if(try_cast(replace(value, ',', '') AS INTEGER) IS NULL, NULL, replace(value, ',', ''))
            WHEN 'decimal_comma' THEN replace(value, ',', '.')
        END AS repaired
    FROM lost
)
SELECT column_name, value, row_count, if(repaired IS NULL, NULL, form) AS fault, repaired FROM read
