WITH events AS ({{ordered_events}}),
changes AS (
    SELECT *,
        success AND place > coalesce(max(place) FILTER (NOT success) OVER (PARTITION BY schema_name, table_name), 0)
            AS is_current
    FROM events
    WHERE evento IN ('table_truncated', 'file_success') AND table_name IS NOT NULL
)
SELECT schema_name, table_name,
    max(event_time) FILTER (NOT success) AS last_truncated_at, max(event_time) FILTER (success) AS last_success_at,
    count(*) FILTER (is_current) AS current_loads,
    CAST(coalesce(sum(rows_inserted) FILTER (is_current), 0) AS BIGINT) AS expected_rows,
    count(file) FILTER (is_current) - count(DISTINCT file) FILTER (is_current) AS repeated_loads,
    date_diff('microsecond', max(event_time) FILTER (success), (SELECT max(event_time) FROM events)) / 1e6
        AS stale_seconds
FROM changes
GROUP BY schema_name, table_name
