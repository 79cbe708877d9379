-- One row per column of the table called profiled.
SELECT d.column_name, count(c.column_name) AS row_count, count(c.column_name) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    if(column_type = 'VARCHAR', count(*) FILTER (value = ''), NULL) AS blank_count,
    if(column_type = 'VARCHAR', max(length(value)), NULL)::INTEGER AS max_length
FROM (DESCRIBE SELECT * FROM profiled) d
LEFT JOIN (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM profiled) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
) c ON c.column_name = d.column_name
GROUP BY d.column_name, column_type
