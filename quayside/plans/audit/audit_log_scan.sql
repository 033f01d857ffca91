WITH documents AS (
    SELECT DISTINCT log_path, line_no, CASE WHEN json_valid(line_text) THEN line_text END AS document
    FROM audit_lines
), envelopes AS (
    SELECT log_path, line_no,
        json_extract_string(document, 'timestamp') AS stamp,
        json_extract_string(document, 'evento') AS evento,
        json_extract(document, 'detalles') AS details
    FROM documents
    WHERE json_type(document, 'evento') = 'VARCHAR'
)
SELECT log_path, line_no, TRY_CAST(stamp AS TIMESTAMP) AS event_time, evento,
    CASE WHEN json_type(details, 'execution_id') = 'VARCHAR'
        THEN json_extract_string(details, 'execution_id') END AS execution_id,
    CASE WHEN json_type(details, 'status') = 'VARCHAR'
        THEN json_extract_string(details, 'status') END AS status,
    CASE WHEN json_type(details, 'file') = 'VARCHAR'
        THEN json_extract_string(details, 'file') END AS file,
    CASE WHEN json_type(details, 'path') = 'VARCHAR'
        THEN json_extract_string(details, 'path') END AS path,
    CASE WHEN json_type(details, 'schema') = 'VARCHAR'
        THEN json_extract_string(details, 'schema') END AS schema_name,
    coalesce(
        CASE WHEN json_type(details, 'destination_table') = 'VARCHAR' THEN json_extract_string(details, 'destination_table') END,
        CASE WHEN json_type(details, 'table') = 'VARCHAR' THEN json_extract_string(details, 'table') END,
        CASE WHEN json_type(details, 'tabla') = 'VARCHAR' THEN json_extract_string(details, 'tabla') END
    ) AS table_name,
    CASE WHEN json_type(details, 'rows') LIKE '%BIGINT'
        THEN TRY_CAST(details['rows'] AS BIGINT) END AS "rows",
    CASE WHEN json_type(details, 'rows_inserted') LIKE '%BIGINT'
        THEN TRY_CAST(details['rows_inserted'] AS BIGINT) END AS rows_inserted,
    CASE WHEN json_type(details, 'duration_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(details['duration_seconds'] AS DOUBLE) END AS duration_seconds,
    CASE WHEN json_type(details, 'cantidad') LIKE '%BIGINT'
        THEN TRY_CAST(details['cantidad'] AS BIGINT) END AS cantidad,
    CASE WHEN json_type(details, 'archivos') = 'ARRAY'
        AND list_has_all(['VARCHAR'], json_type(details, '$.archivos[*]'))
        THEN json_extract_string(details, '$.archivos[*]') END AS archivos,
    CASE WHEN json_type(details, 'total_files') LIKE '%BIGINT'
        THEN TRY_CAST(details['total_files'] AS BIGINT) END AS total_files,
    CASE WHEN json_type(details, 'files_ok') LIKE '%BIGINT'
        THEN TRY_CAST(details['files_ok'] AS BIGINT) END AS files_ok,
    CASE WHEN json_type(details, 'files_error') LIKE '%BIGINT'
        THEN TRY_CAST(details['files_error'] AS BIGINT) END AS files_error,
    CASE WHEN json_type(details, 'total_rows') LIKE '%BIGINT'
        THEN TRY_CAST(details['total_rows'] AS BIGINT) END AS total_rows,
    CASE WHEN json_type(details, 'total_tasks') LIKE '%BIGINT'
        THEN TRY_CAST(details['total_tasks'] AS BIGINT) END AS total_tasks,
    CASE WHEN json_type(details, 'successful_tasks') LIKE '%BIGINT'
        THEN TRY_CAST(details['successful_tasks'] AS BIGINT) END AS successful_tasks,
    CASE WHEN json_type(details, 'failed_tasks') LIKE '%BIGINT'
        THEN TRY_CAST(details['failed_tasks'] AS BIGINT) END AS failed_tasks,
    CASE WHEN json_type(details, 'error') = 'VARCHAR'
        THEN json_extract_string(details, 'error') END AS error,
    CASE WHEN json_type(details, 'error_type') = 'VARCHAR'
        THEN json_extract_string(details, 'error_type') END AS error_type,
    CASE WHEN json_type(details, 'message') = 'VARCHAR'
        THEN json_extract_string(details, 'message') END AS message,
    CASE WHEN json_type(details, 'detail') = 'VARCHAR'
        THEN json_extract_string(details, 'detail') END AS detail
FROM envelopes
WHERE regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
    AND stamp >= '0001' AND TRY_CAST(stamp AS TIMESTAMP) IS NOT NULL
