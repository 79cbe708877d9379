WITH stays AS (
    SELECT regexp_replace(upper(address), ' +', ' ', 'g') AS premises, account_number,
        min(license_term_start_date) AS moved_in, max(license_term_expiration_date) AS moved_out
    FROM (${clean_licenses})
    WHERE account_number <> '' AND address <> '' AND license_term_start_date <= license_term_expiration_date
    GROUP BY ALL
)
SELECT own.*,
    first(other.account_number ORDER BY other.moved_out DESC, other.account_number)
        FILTER (other.moved_out < own.moved_in) AS previous_account,
    count(*) FILTER (own.moved_in BETWEEN other.moved_in AND other.moved_out) - 1 AS co_tenants,
    (min(greatest(own.moved_in - other.moved_out - 1, 0)) FILTER (other.moved_in < own.moved_in))::INTEGER AS vacant_days
FROM stays own JOIN stays other ON own.premises = other.premises
GROUP BY own.premises, own.account_number, own.moved_in, own.moved_out
