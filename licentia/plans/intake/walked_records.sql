-- The records of each good page that a pull visits, as maps, with the status that the pull ends in.
WITH pages AS (SELECT *, max(ending) OVER (PARTITION BY endpoint, pull_id) AS status FROM (${walked_pages})),
bodies AS (
    SELECT p.*, from_json(a.body, '["MAP(VARCHAR, VARCHAR)"]') AS records
    FROM pages p JOIN api_pages a USING (response_id)
    WHERE coalesce(p.ending, 'complete') = 'complete'
)
SELECT endpoint, pull_id, status, page_offset,
    (generate_subscripts(records, 1) - 1)::INTEGER AS position, unnest(records) AS record
FROM bodies
