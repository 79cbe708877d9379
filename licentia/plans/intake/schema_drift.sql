WITH steps AS (
    SELECT dataset, export_date, lag(export_date) OVER (PARTITION BY dataset ORDER BY export_date) AS previous_date
    FROM export_files WHERE file_name LIKE '%.csv' GROUP BY 1, 2
)
SELECT s.dataset, s.export_date, h.column_name, s.previous_date,
    if(min(h.export_date) = s.export_date, 'added', 'removed') AS change
FROM steps s
JOIN (${file_headers}) h ON h.dataset = s.dataset AND h.export_date IN (s.export_date, s.previous_date)
WHERE s.previous_date IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT h.export_date) = 1
