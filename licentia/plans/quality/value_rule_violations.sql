SELECT license_id, rule, count(*) AS row_count
FROM (
    SELECT license_id,
        account_number = '' AS blank_account,
        license_term_expiration_date < license_term_start_date AS term_reversed,
        date_issued < application_created_date AS issued_before_applied,
        (latitude IS NULL) <> (longitude IS NULL) AS half_position,
        abs(latitude) > 90 OR abs(longitude) > 180 AS position_out_of_range,
        latitude = 0 AND longitude = 0 AS zero_position
    FROM (${clean_licenses})
) UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (license_id))))
WHERE broken
GROUP BY 1, 2
