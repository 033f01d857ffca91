SELECT r.* EXCLUDE (load_id),
    execution_id AS _execution_id, source_file AS _source_file, load_timestamp AS _load_timestamp
FROM landed_rides r LEFT JOIN load_log l ON r.load_id = l.load_id AND l.table_name = 'rides'
