WITH events AS ({{ordered_events}}),
steps AS (
    SELECT *, lead(place) OVER (PARTITION BY execution_id, file ORDER BY place) AS next_place
    FROM events
    WHERE execution_id IS NOT NULL AND (evento = 'file_start' OR success OR failure)
), pairs AS (
    SELECT s.place AS first_place, r.place AS result_place
    FROM steps s
    LEFT JOIN steps r ON r.place = s.next_place AND r.evento IN ('file_success', 'file_error')
    WHERE s.evento = 'file_start'
), loads AS (
    SELECT * FROM pairs
    UNION ALL
    SELECT place, place FROM steps ANTI JOIN pairs ON place = result_place WHERE evento != 'file_start'
)
SELECT f.log_path, f.line_no, f.execution_id, f.file AS file_path, regexp_extract(f.file, '[^/]*$') AS file_name,
    f.schema_name AS destination_schema, f.table_name AS destination_table,
    CASE WHEN f.evento = 'file_start' THEN f.event_time END AS start_time, r.event_time AS end_time,
    CASE WHEN r.success THEN 'SUCCESS' WHEN r.failure THEN 'FAILED' ELSE 'OPEN' END AS status,
    r.rows_inserted, r.duration_seconds, r.error AS error_message
FROM loads JOIN steps f ON f.place = first_place LEFT JOIN steps r ON r.place = result_place
