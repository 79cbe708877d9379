WITH owners AS (
    SELECT *, nullif(ltrim(regexp_replace(account_number, '[ \t\xA0]', '', 'g'), '0'), '') AS loose
    FROM (${clean_owners})
),
unmatched AS (
    SELECT *, nullif(ltrim(regexp_replace(account_number, '[ \t\xA0]', '', 'g'), '0'), '') AS loose
    FROM (${clean_licenses}) ANTI JOIN owners USING (account_number)
),
found AS (
    SELECT license_id, u.account_number, 1 AS rank, 'loose_key' AS method, o.account_number AS candidate
    FROM unmatched u JOIN owners o USING (loose)
    UNION ALL
    SELECT license_id, u.account_number, 2, 'legal_name', o.account_number
    FROM unmatched u JOIN owners o ON upper(u.legal_name) = upper(o.legal_name)
    WHERE u.legal_name <> '' AND o.account_number <> ''
    UNION ALL
    SELECT license_id, account_number, 3, 'none', NULL FROM unmatched
)
SELECT license_id, account_number, method, count(DISTINCT candidate) AS candidates,
    if(candidates = 1, min(candidate), NULL) AS owner_account
FROM found
GROUP BY license_id, account_number, rank, method
QUALIFY rank = min(rank) OVER (PARTITION BY license_id, account_number)
