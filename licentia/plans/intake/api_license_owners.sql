SELECT ${merged_columns}
FROM (${paged_license_ingest}) l
LEFT JOIN (WITH owner_export AS (${paged_owner_ingest}) ${clean_owners}) o ON l.account_number = o.account_number
