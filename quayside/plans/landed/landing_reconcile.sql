WITH landed AS (
    SELECT 'rides' AS table_name, load_id, count(*) AS arrived FROM landed_rides GROUP BY load_id
    UNION ALL
    SELECT 'members', load_id, count(*) FROM landed_members GROUP BY load_id
)
SELECT table_name, load_id, rows_inserted AS logged_rows, coalesce(arrived, 0) AS landed_rows,
    CASE WHEN execution_id IS NULL THEN 'unlogged' WHEN logged_rows IS NULL THEN 'uncounted'
        WHEN landed_rows = logged_rows THEN 'match' WHEN landed_rows < logged_rows THEN 'short'
        ELSE 'excess' END AS status
FROM load_log FULL JOIN landed USING (table_name, load_id)
