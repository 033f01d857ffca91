WITH events AS ({{ordered_events}}),
results AS (
    SELECT *,
        count(*) FILTER (success) OVER (PARTITION BY schema_name, table_name ORDER BY place DESC) AS successes_left
    FROM events
    WHERE (success OR failure) AND table_name IS NOT NULL
)
SELECT arg_min(log_path, place) AS log_path, arg_min(line_no, place) AS line_no, schema_name, table_name,
    count(*) FILTER (failure) AS failures,
    min(event_time) AS first_failed_at, max(event_time) FILTER (failure) AS last_failed_at,
    last(error ORDER BY place) FILTER (failure) AS last_error, max(event_time) FILTER (success) AS recovered_at
FROM results
GROUP BY schema_name, table_name, successes_left
HAVING failures >= 2
