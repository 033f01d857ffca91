WITH events AS ({{ordered_events}})
SELECT execution_id, row_number() OVER run AS event_no, event_time, evento, table_name, file,
    date_diff('microsecond', min(event_time) OVER run, event_time) / 1e6 AS elapsed_seconds
FROM events
WHERE execution_id IS NOT NULL
WINDOW run AS (PARTITION BY execution_id ORDER BY place)
