SELECT *,
    row_number() OVER (ORDER BY event_time, log_path, line_no) AS place,
    evento = 'file_success' AS success,
    evento IN ('file_error', 'table_creation_error') AS failure
FROM ({{audit_log_scan}})
