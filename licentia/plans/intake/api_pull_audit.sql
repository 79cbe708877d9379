WITH walks AS (
    SELECT endpoint, pull_id, max(ending) AS status, max(page_offset) AS stop_offset, count(response_id) AS used
    FROM (${walked_pages}) GROUP BY 1, 2
),
contents AS (
    SELECT endpoint, pull_id, count(*) AS records, count(DISTINCT list_sort(map_entries(record))) AS different
    FROM (${walked_records}) GROUP BY 1, 2
),
answers AS (SELECT endpoint, pull_id, count(*) AS given FROM api_pages GROUP BY 1, 2)
SELECT endpoint, pull_id, status, stop_offset, coalesce(records, 0) AS records,
    coalesce(records - different, 0) AS repeated_records, given - used AS unused_responses
FROM walks JOIN answers USING (endpoint, pull_id) LEFT JOIN contents USING (endpoint, pull_id)
