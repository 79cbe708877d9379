SELECT license_id, update_id, updated_at, is_deleted, account_number, license_status, license_term_expiration_date,
    count(*) OVER (PARTITION BY license_id) AS updates
FROM (${stream_clean_licenses})
QUALIFY row_number() OVER (PARTITION BY license_id ORDER BY updated_at DESC, update_id DESC) = 1
