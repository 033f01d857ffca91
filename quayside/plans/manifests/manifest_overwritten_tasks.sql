WITH tasks AS (SELECT * FROM ({{resolved_tasks}}) WHERE active AND table_name != '')
SELECT t.task_id, t.execution_id, schema_name, table_name, arg_min(later.task_id, later.task_seq) AS discarded_by
FROM tasks t JOIN tasks later USING (manifest_id, schema_name, table_name)
WHERE later.task_seq > t.task_seq AND later.truncate_before_load
GROUP BY ALL
