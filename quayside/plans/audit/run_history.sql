WITH events AS ({{ordered_events}}),
closings AS (
    SELECT * FROM events
    WHERE evento IN ('process_complete', 'process_failed')
    QUALIFY place = max(place) OVER (PARTITION BY execution_id)
), runs AS (
    SELECT execution_id, min(event_time) AS start_time,
        count(*) FILTER (success) AS successes, count(*) FILTER (failure) AS failures,
        CAST(coalesce(sum(rows_inserted) FILTER (success), 0) AS BIGINT) AS loaded
    FROM events
    WHERE execution_id IS NOT NULL
    GROUP BY execution_id
)
SELECT execution_id, start_time, event_time AS end_time,
    CASE WHEN evento IS NULL THEN 'OPEN' WHEN evento = 'process_failed' THEN 'FAILED' ELSE status END AS status,
    successes + failures AS total_files, successes AS successful_files, failures AS failed_files,
    loaded AS total_rows_inserted,
    date_diff('microsecond', start_time, event_time) // 1000000 AS total_duration_seconds
FROM runs LEFT JOIN closings USING (execution_id)
