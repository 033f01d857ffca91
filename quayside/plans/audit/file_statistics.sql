WITH events AS ({{ordered_events}})
SELECT file AS file_path, count(*) AS attempts,
    count(*) FILTER (success) AS successes, count(*) FILTER (failure) AS failures,
    CAST(coalesce(sum(rows_inserted) FILTER (success), 0) AS BIGINT) AS total_rows,
    avg(duration_seconds) FILTER (success) AS mean_seconds,
    sum(rows_inserted) FILTER (success AND duration_seconds > 0)
        / sum(duration_seconds) FILTER (success AND duration_seconds > 0 AND rows_inserted IS NOT NULL)
        AS rows_per_second,
    max(event_time) AS last_attempt_at, arg_max(success, place) AS last_ok
FROM events
WHERE (success OR failure) AND file IS NOT NULL
GROUP BY file
