WITH loads AS (
    SELECT 'rides' AS table_name, load_id, count(*) AS rows_count FROM landed_rides GROUP BY load_id
    UNION ALL
    SELECT 'members', load_id, count(*) FROM landed_members GROUP BY load_id
)
SELECT l.table_name, l.load_id, rows_count,
    count(DISTINCT row_no) FILTER (violated AND severity = 'error') AS error_rows,
    count(DISTINCT row_no) FILTER (violated AND severity = 'warn') AS warn_rows,
    error_rows <= 0.05 * rows_count AS promoted
FROM loads l
LEFT JOIN ({{rule_checks}}) c ON l.table_name = c.table_name AND l.load_id IS NOT DISTINCT FROM c.load_id
GROUP BY 1, 2, 3
