WITH tasks AS ({{resolved_tasks}})
SELECT file_id, file_path, feed, modified_at,
    (SELECT CAST(coalesce(sum(octet_length(line_bytes)), 0) AS BIGINT) FROM file_lines l WHERE l.file_id = f.file_id)
        AS size_bytes,
    CASE WHEN file_path IN (SELECT source_file FROM load_log) THEN 'changed_since_load'
        WHEN file_path IN (SELECT file_path FROM tasks) THEN 'only_inactive_tasks'
        ELSE 'never_listed' END AS reason
FROM source_files f
WHERE readable AND NOT is_directory AND regexp_matches(file_path, '[^/]\.([cC][sS][vV]|[tT][xX][tT])$')
    AND NOT EXISTS (FROM tasks t WHERE t.file_path = f.file_path AND active)
    AND NOT EXISTS (FROM load_log WHERE source_file = f.file_path AND load_timestamp >= f.modified_at)
