SELECT month_start, license_description, count(DISTINCT license_id) AS licenses,
    count(DISTINCT account_number) AS accounts
FROM (
    SELECT *, unnest(generate_series(
        date_trunc('month', license_term_start_date),
        least(license_term_expiration_date, DATE '2026-06-01'),
        INTERVAL 1 MONTH))::DATE AS month_start
    FROM (${clean_licenses})
)
WHERE month_start BETWEEN license_term_start_date AND license_term_expiration_date
GROUP BY 1, 2
