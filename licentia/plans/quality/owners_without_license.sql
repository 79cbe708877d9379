SELECT *,
    CASE WHEN account_number IS NULL THEN 'null_key'
        WHEN account_number IN (SELECT trim(account_number, ' ') FROM license_export) THEN 'licenses_rejected'
        ELSE 'no_license' END AS reason
FROM (${clean_owners}) ANTI JOIN (${clean_licenses}) USING (account_number)
