SELECT license_description, application_type, count(*) AS applications, avg(wait) AS mean_days,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_days,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_days,
    max(wait) AS max_days
FROM (SELECT *, (date_issued - application_created_date)::INTEGER AS wait FROM (${clean_licenses}))
WHERE wait >= 0
GROUP BY 1, 2
