SELECT m.execution_id, count(*) FILTER (active) AS cantidad,
    coalesce(list(regexp_extract(coalesce(file_path, ''), '[^/]*$') ORDER BY task_seq) FILTER (active), []) AS archivos,
    count(*) FILTER (NOT active) AS inactive_tasks
FROM manifests m LEFT JOIN ({{resolved_tasks}}) USING (manifest_id)
GROUP BY m.execution_id
