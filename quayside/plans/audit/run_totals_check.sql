WITH events AS ({{ordered_events}}),
last_events AS (
    SELECT * FROM events QUALIFY place = max(place) OVER (PARTITION BY execution_id, evento)
), counted AS (
    SELECT execution_id,
        count(*) FILTER (success OR failure) AS counted_tasks, count(*) FILTER (failure) AS counted_failed,
        CAST(coalesce(sum(rows_inserted) FILTER (success), 0) AS BIGINT) AS counted_rows
    FROM events
    GROUP BY execution_id
)
SELECT r.execution_id, r.total_tasks AS reported_tasks, r.failed_tasks AS reported_failed,
    r.total_rows AS reported_rows, counted_tasks, counted_failed, counted_rows, s.total_rows AS cataloged_rows,
    coalesce(r.total_tasks = counted_tasks AND r.failed_tasks = counted_failed AND r.total_rows = counted_rows, false)
        AS log_complete,
    s.total_rows - r.total_rows AS catalog_gap
FROM last_events r
JOIN counted c ON c.execution_id = r.execution_id
LEFT JOIN last_events s ON s.execution_id = r.execution_id AND s.evento = 'pipeline_summary'
WHERE r.evento = 'process_complete'
