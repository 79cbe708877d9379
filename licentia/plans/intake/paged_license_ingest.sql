WITH pulled AS (SELECT ${license_fields} FROM (${walked_records}) WHERE endpoint = 'licenses' AND status = 'complete'),
license_export AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, 'date|complete|issuance')),
        regexp_replace(COLUMNS('date|complete|issuance'),
            '^ *(\d{4})-(\d\d)-(\d\d)T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3} *\z', '\2/\3/\1')
    FROM pulled
)
${clean_licenses}
