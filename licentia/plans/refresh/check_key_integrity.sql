WITH counts AS (
    SELECT 'original_business_licenses' AS dataset, count(*) AS row_count,
        count(*) FILTER (account_number IS NULL OR license_id IS NULL) AS null_key_rows
    FROM license_export
    UNION ALL
    SELECT 'business_licenses', count(*), count(*) FILTER (account_number IS NULL OR license_id IS NULL)
    FROM (${clean_licenses})
    UNION ALL
    SELECT 'business_license_owners', count(*), count(*) FILTER (account_number IS NULL OR license_id IS NULL)
    FROM (${merge_license_owners})
)
SELECT *, CASE WHEN row_count = 0 THEN 'empty' WHEN null_key_rows > 0 THEN 'null_key' END AS failure FROM counts
