SELECT account_number, l.legal_name AS license_name, o.legal_name AS owner_name,
    CASE WHEN l.legal_name = '' OR o.legal_name = '' THEN 'blank'
        WHEN regexp_replace(upper(l.legal_name), '[^\pL\p{Nd}]', '', 'g')
            = regexp_replace(upper(o.legal_name), '[^\pL\p{Nd}]', '', 'g') THEN 'cosmetic'
        ELSE 'different' END AS kind,
    count(DISTINCT license_id) AS licenses
FROM (${clean_licenses}) l JOIN (${clean_owners}) o USING (account_number)
WHERE l.legal_name <> o.legal_name
GROUP BY 1, 2, 3
