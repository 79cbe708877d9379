-- Each offset that a pull visits, in turn. The last one has the pull's status as its ending.
WITH RECURSIVE firsts AS (
    SELECT *, if(json_valid(body), body, 'null')::JSON AS page FROM api_pages
    QUALIFY row_number() OVER (PARTITION BY endpoint, pull_id, page_offset ORDER BY response_id) = 1
),
judged AS (
    SELECT endpoint, pull_id, page_offset, response_id,
        CASE
            WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN json_type(page) <> 'ARRAY' THEN 'bad_body'
            WHEN len(list_filter(json_type(page, '$$[*]'), lambda kind: kind <> 'OBJECT')) > 0 THEN 'bad_body'
            WHEN json_array_length(page) < 1000 THEN 'complete'
        END AS ending
    FROM firsts
),
walk AS (
    SELECT DISTINCT endpoint, pull_id, 0::BIGINT AS page_offset FROM api_pages
    UNION ALL
    SELECT endpoint, pull_id, page_offset + 1000
    FROM walk JOIN judged USING (endpoint, pull_id, page_offset) WHERE ending IS NULL
)
SELECT endpoint, pull_id, page_offset, response_id, if(response_id IS NULL, 'missing_page', ending) AS ending
FROM walk LEFT JOIN judged USING (endpoint, pull_id, page_offset)
