SELECT * EXCLUDE (manifest_id) FROM ({{resolved_tasks}})
