WITH terms AS (
    SELECT *, max(license_term_expiration_date) OVER (PARTITION BY account_number, license_number) AS expires_on
    FROM (${merge_license_owners}) WHERE license_number <> ''
)
SELECT account_number, license_number, max(license_id) AS license_id, expires_on,
    (expires_on - DATE '2026-06-30')::INTEGER AS days_left,
    list_sort(list_distinct(list(nullif(full_name, '')))) AS contacts
FROM terms
WHERE license_term_expiration_date = expires_on AND upper(license_status) = 'ISSUED' AND days_left BETWEEN 0 AND 90
GROUP BY account_number, license_number, expires_on
