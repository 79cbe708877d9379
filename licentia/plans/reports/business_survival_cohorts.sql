WITH accounts AS (
    SELECT min(license_term_start_date) AS opened, max(license_term_expiration_date) AS closed
    FROM (${clean_licenses})
    WHERE account_number <> '' AND license_term_start_date <= license_term_expiration_date
    GROUP BY account_number
),
ages AS (SELECT *, unnest(range(1, 2027 - year(opened)))::INTEGER AS years FROM accounts)
SELECT year(opened)::INTEGER AS cohort_year, years, count(*) AS eligible,
    count(*) FILTER (closed >= opened + to_years(years)) AS survivors, survivors / eligible AS survival_rate
FROM ages
WHERE opened + to_years(years) <= DATE '2026-06-30'
GROUP BY 1, 2
