WITH events AS ({{ordered_events}}),
followed AS (
    SELECT *,
        min(place) FILTER (success OR failure)
            OVER (PARTITION BY execution_id, schema_name, table_name ORDER BY place DESC) AS result_place,
        min(event_time) FILTER (success) OVER (PARTITION BY schema_name, table_name ORDER BY place DESC) AS refilled_at
    FROM events
)
SELECT t.log_path, t.line_no, t.execution_id, t.schema_name, t.table_name, t.event_time AS truncated_at,
    CASE WHEN r.failure THEN 'failed' ELSE 'no_result' END AS cause, r.error, t.refilled_at,
    date_diff('microsecond', t.event_time, t.refilled_at) / 1e6 AS empty_seconds
FROM followed t LEFT JOIN events r ON r.place = t.result_place
WHERE t.evento = 'table_truncated' AND t.execution_id IS NOT NULL AND t.table_name IS NOT NULL
    AND r.success IS NOT TRUE
