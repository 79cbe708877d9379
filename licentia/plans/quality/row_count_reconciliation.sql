WITH typed AS (SELECT export_date, ${typed_license_columns} FROM license_snapshots),
tagged AS (
    SELECT export_date, if(account_number IS NULL OR license_id IS NULL, 'rejected', 'accepted') AS tag FROM typed
    UNION ALL SELECT export_date, 'kept' FROM (${clean_license_snapshots})
    UNION ALL SELECT export_date, 'owner read' FROM owner_snapshots
    UNION ALL SELECT export_date, 'owner kept' FROM (${clean_owner_snapshots})
    UNION ALL SELECT export_date, if(full_name IS NULL, 'unmatched', 'matched') FROM (${snapshot_backfill})
)
SELECT export_date,
    count(*) FILTER (tag IN ('accepted', 'rejected')) AS licenses_read,
    count(*) FILTER (tag = 'rejected') AS licenses_rejected,
    count(*) FILTER (tag = 'accepted') - count(*) FILTER (tag = 'kept') AS licenses_repeated,
    count(*) FILTER (tag = 'kept') AS licenses_kept,
    count(*) FILTER (tag = 'owner read') AS owners_read,
    count(*) FILTER (tag = 'owner kept') AS owners_kept,
    count(*) FILTER (tag = 'unmatched') AS licenses_unmatched,
    count(*) FILTER (tag IN ('matched', 'unmatched')) AS merged_rows,
    1 - licenses_unmatched / nullif(licenses_kept, 0) AS match_rate
FROM tagged
GROUP BY export_date
