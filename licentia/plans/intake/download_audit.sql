WITH files AS (
    SELECT * EXCLUDE (content), file_name LIKE '%.csv' AS finished, split_part(file_name, '.csv', 1) AS piece
    FROM export_files
)
SELECT dataset, export_date,
    count(*) FILTER (finished) AS finished_files,
    count(*) FILTER (finished AND landed_at::DATE > export_date) AS late_files,
    count(*) FILTER (NOT finished) AS leftover_files,
    count(DISTINCT piece) - count(DISTINCT piece) FILTER (finished) AS abandoned_pieces,
    max(landed_at) FILTER (finished) AS last_landed_at
FROM files
GROUP BY ALL
