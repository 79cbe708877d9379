SELECT date_trunc('hour', raw.updated_at) AS window_start, count(*) AS deliveries,
    count(DISTINCT update_id) AS updates,
    count(DISTINCT update_id) FILTER (raw.is_deleted) AS deletions,
    count(DISTINCT update_id) FILTER (typed.license_id IS NULL OR raw.account_number IS NULL AND NOT raw.is_deleted)
        AS bad_keys,
    count(DISTINCT update_id) FILTER (trim(raw.date_issued, ' ') <> '' AND typed.date_issued IS NULL) AS bad_dates,
    count(DISTINCT update_id) FILTER (published_at > raw.updated_at + INTERVAL 1 HOUR) AS late,
    bad_keys = 0 AS passed
FROM license_updates raw JOIN (${typed_updates}) typed USING (update_id)
GROUP BY 1
