SELECT 'business_owners' AS dataset, * FROM (WITH profiled AS (${clean_owners}) ${table_profile})
UNION ALL
SELECT 'business_licenses', * FROM (WITH profiled AS (${clean_licenses}) ${table_profile})
UNION ALL
SELECT 'business_license_owners', * FROM (WITH profiled AS (${merge_license_owners}) ${table_profile})
