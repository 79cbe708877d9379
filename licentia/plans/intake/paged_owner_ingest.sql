SELECT pull_id, page_offset, position, ${owner_fields}
FROM (${walked_records})
WHERE endpoint = 'owners' AND status = 'complete'
