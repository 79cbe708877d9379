SELECT update_id, license_id, updated_at, lag(update_id) OVER w AS previous_update_id,
    lag(new_status) OVER w AS old_status, new_status
FROM (SELECT *, if(is_deleted, 'DELETED', upper(license_status)) AS new_status FROM (${typed_updates}))
WHERE license_id IS NOT NULL AND new_status <> ''
WINDOW w AS (PARTITION BY license_id ORDER BY updated_at, update_id)
QUALIFY old_status <> new_status
