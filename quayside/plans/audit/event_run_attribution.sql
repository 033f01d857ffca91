WITH events AS ({{audit_log_scan}})
SELECT e.log_path, e.line_no, e.evento, e.table_name, known.execution_id
FROM (SELECT * FROM events WHERE execution_id IS NULL) e
ASOF LEFT JOIN (SELECT * FROM events WHERE execution_id IS NOT NULL) known
    ON e.log_path = known.log_path AND e.line_no > known.line_no
