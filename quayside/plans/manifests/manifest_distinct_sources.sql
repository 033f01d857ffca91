SELECT manifest_id, file_path, task_id, task_seq, count(*) OVER same_path - 1 AS dropped_tasks
FROM ({{resolved_tasks}})
WHERE file_path IS NOT NULL
WINDOW same_path AS (PARTITION BY manifest_id, file_path)
QUALIFY task_seq = min(task_seq) OVER same_path
