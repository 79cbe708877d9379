SELECT 'owner_export' AS dataset, count(*) AS row_count, (SELECT count(*) FROM (${clean_owners})) AS cleaned_rows
FROM owner_export
UNION ALL
SELECT 'license_export', count(*), (SELECT count(*) FROM (${clean_licenses})) FROM license_export
