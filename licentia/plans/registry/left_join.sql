SELECT l.account_number, l.* EXCLUDE (account_number),
    o.legal_name AS owner_legal_name, o.* EXCLUDE (account_number, legal_name)
FROM (${clean_licenses}) l
LEFT JOIN (${clean_owners}) o ON l.account_number = o.account_number
