WITH winners AS (
    SELECT * FROM (${stream_clean_licenses})
    QUALIFY row_number() OVER (PARTITION BY license_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS update_id FROM (${clean_licenses}) ANTI JOIN winners USING (license_id)
UNION ALL
SELECT ${license_column_list}, update_id FROM winners WHERE NOT is_deleted
