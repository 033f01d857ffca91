WITH events AS ({{ordered_events}}),
logs AS (
    SELECT DISTINCT log_path,
        regexp_extract(log_path, '^(.*)/', 1) AS folder,
        regexp_extract(log_path, '[^/]*$') AS name
    FROM audit_lines
), latest AS (
    SELECT * FROM logs
    WHERE starts_with(name, 'log_') AND ends_with(name, '.json')
    QUALIFY name = max(name) OVER (PARTITION BY folder)
)
SELECT folder, log_path, line_no, event_time, evento, execution_id, table_name, file, rows_inserted,
    duration_seconds, error
FROM events JOIN latest USING (log_path)
