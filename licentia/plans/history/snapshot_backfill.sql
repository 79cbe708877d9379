SELECT export_date, * EXCLUDE (export_date)
FROM (
    SELECT ${merged_columns}
    FROM (${clean_license_snapshots}) l
    LEFT JOIN (${clean_owner_snapshots}) o ON l.export_date = o.export_date AND l.account_number = o.account_number
)
