SELECT *,
    CASE
        WHEN account_number IS NULL THEN 'null_account_number'
        WHEN license_id IS NULL THEN 'null_license_id'
        WHEN trim(license_id, ' ') = '' THEN 'blank_license_id'
        WHEN NOT regexp_full_match(license_id, '\s*[+-]?[0-9]+\s*') THEN 'bad_license_id'
        WHEN try_cast(license_id AS INTEGER) IS NULL THEN 'license_id_overflow'
    END AS reason
FROM license_export
WHERE reason IS NOT NULL
