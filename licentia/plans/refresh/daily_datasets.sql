-- Common table expressions: each day's cleaned owners and licenses, their merge, and how the day's run ends.
owner_records AS (${downloaded_owners}),
license_records AS (${downloaded_licenses}),
key_types AS (SELECT export_date, inferred_type FROM (${csv_infer_types}) WHERE column_name = 'account_number'),
day_owners AS (
    SELECT DISTINCT *, ${full_name_column}
    FROM (
        SELECT export_date, others, ${tidy_owner_columns}
        FROM (
            SELECT * REPLACE (CASE
                WHEN inferred_type IN ('int', 'bigint', 'decimal') THEN try_cast(account_number AS HUGEINT)::VARCHAR
                WHEN inferred_type = 'double' THEN try_cast(account_number AS DOUBLE)::VARCHAR
                ELSE account_number END AS account_number)
            FROM (
                SELECT export_date, inferred_type, ${owner_fields}, ${unknown_fields}
                FROM owner_records JOIN key_types USING (export_date),
                    (SELECT list(column_name) AS known FROM (DESCRIBE owner_export))
            )
        )
    )
),
day_licenses AS (
    SELECT DISTINCT *
    FROM (
        SELECT export_date, others, ${typed_license_columns}
        FROM (
            SELECT export_date, ${license_fields}, ${unknown_fields}
            FROM license_records, (SELECT list(column_name) AS known FROM (DESCRIBE license_export))
        )
    )
    WHERE account_number IS NOT NULL AND license_id IS NOT NULL
),
day_merged AS (
    SELECT l.*, title, full_name FROM day_licenses l LEFT JOIN day_owners USING (export_date, account_number)
),
day_headers AS (${normalize_column_names}),
day_files AS (${check_required_columns}),
day_outcomes AS (
    SELECT export_date,
        CASE
            WHEN export_date NOT IN (SELECT export_date FROM day_files WHERE dataset = 'owners')
                OR export_date NOT IN (SELECT export_date FROM day_files WHERE dataset = 'licenses')
                THEN 'missing_input'
            WHEN export_date IN (SELECT export_date FROM day_files WHERE NOT passed)
                OR export_date IN (
                    SELECT export_date FROM day_headers WHERE collides AND dataset IN ('owners', 'licenses'))
                THEN 'bad_header'
            WHEN export_date IN (SELECT export_date FROM license_records WHERE malformed) THEN 'malformed_csv'
            WHEN export_date NOT IN (SELECT export_date FROM day_owners INTERSECT SELECT export_date FROM day_licenses)
                THEN 'empty_dataset'
            ELSE 'ok'
        END AS outcome
    FROM (SELECT DISTINCT export_date FROM export_files)
)
