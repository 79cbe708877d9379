WITH days AS (
    SELECT export_date, row_number() OVER w AS day_number, lead(export_date) OVER w AS next_date
    FROM license_snapshots GROUP BY 1 WINDOW w AS (ORDER BY export_date)
),
runs AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY ${license_column_list} ORDER BY export_date) AS run
    FROM (${clean_license_snapshots}) JOIN days USING (export_date)
)
SELECT ${license_column_list},
    min(export_date) AS valid_from, arg_max_null(next_date, export_date) AS valid_to, valid_to IS NULL AS is_current
FROM runs
GROUP BY run, ${license_column_list}
