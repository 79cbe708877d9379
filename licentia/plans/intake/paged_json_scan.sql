WITH pulled AS (SELECT * FROM (${walked_records}) WHERE status = 'complete')
SELECT endpoint, pull_id, page_offset, position, ${license_fields} FROM pulled WHERE endpoint = 'licenses'
UNION ALL BY NAME
SELECT endpoint, pull_id, page_offset, position, ${owner_fields} FROM pulled WHERE endpoint = 'owners'
