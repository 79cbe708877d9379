SELECT ${merged_columns}
FROM (${clean_licenses}) l
LEFT JOIN (${clean_owners}) o ON l.account_number = o.account_number
