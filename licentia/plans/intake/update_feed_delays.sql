WITH delays AS (
    SELECT DISTINCT update_id, updated_at::DATE AS changed_on, date_sub('minute', updated_at, published_at) AS minutes
    FROM license_updates
)
SELECT changed_on, count(*) AS updates, avg(minutes) AS mean_minutes,
    list(minutes ORDER BY minutes)[(count(*) + 1) // 2] AS median_minutes,
    list(minutes ORDER BY minutes)[(99 * count(*) + 99) // 100] AS p99_minutes,
    max(minutes) AS max_minutes
FROM delays
GROUP BY changed_on
