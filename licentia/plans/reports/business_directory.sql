WITH licenses AS (${clean_licenses}),
owners AS (${clean_owners}),
licensed AS (
    SELECT account_number, count(DISTINCT site_number) AS sites, count(DISTINCT license_id) AS licenses,
        first(legal_name ORDER BY date_issued DESC NULLS LAST, license_id DESC, legal_name)
            FILTER (legal_name <> '') AS license_name,
        first(doing_business_as_name ORDER BY date_issued DESC NULLS LAST, license_id DESC, doing_business_as_name)
            FILTER (doing_business_as_name <> '') AS doing_business_as_name,
        first(address ORDER BY date_issued DESC NULLS LAST, license_id DESC, address) FILTER (address <> '') AS address
    FROM licenses GROUP BY account_number
),
named AS (
    SELECT account_number, list_sort(list_distinct(list(nullif(legal_name, '')))) AS names
    FROM (SELECT account_number, legal_name FROM licenses UNION SELECT account_number, legal_name FROM owners)
    WHERE account_number <> '' GROUP BY account_number
)
SELECT account_number, coalesce(license_name, names[1]) AS legal_name,
    CASE WHEN license_name IS NOT NULL THEN 'license' WHEN len(names) > 0 THEN 'owner' END AS name_source,
    [name FOR name IN names IF name <> coalesce(license_name, names[1])] AS other_names,
    doing_business_as_name, address, coalesce(sites, 0) AS sites, coalesce(licenses, 0) AS licenses
FROM named LEFT JOIN licensed USING (account_number)
