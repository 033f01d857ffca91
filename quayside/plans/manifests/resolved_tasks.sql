SELECT task_id, execution_id, task_seq,
    CASE WHEN left(file_path, 1) IN ('/', '\') THEN '' ELSE base_dir || '/' END
        || replace(file_path, '\', '/') AS file_path,
    CASE WHEN regexp_full_match(file_encoding, '[Ll][Aa][Tt][Ii][Nn]1|[Ii][Ss][Oo]-8859-1')
        THEN 'latin1' ELSE 'utf8' END AS encoding,
    CASE WHEN db_engine = 'sqlserver' THEN 'raw' WHEN db_engine IN ('mysql', 'mariadb') THEN 'backslash'
        ELSE 'quoted' END AS dialect,
    coalesce(trim(table_destination, ' '), '') AS table_name,
    coalesce(default_schema, t.schema_name, task_defaults.schema_name, '') AS schema_name,
    CASE WHEN t.field_delimiter IN (';', ',', '|', chr(9)) THEN t.field_delimiter
        WHEN task_defaults.field_delimiter IN (';', ',', '|', chr(9)) THEN task_defaults.field_delimiter
        ELSE ';' END AS delimiter,
    coalesce(t.crear_tabla_si_no_existe, task_defaults.crear_tabla_si_no_existe, true) AS crear_tabla_si_no_existe,
    coalesce(t.truncate_before_load, task_defaults.truncate_before_load, false) AS truncate_before_load,
    coalesce(t.active, task_defaults.active, true) AS active,
    manifest_id
FROM load_tasks t JOIN manifests USING (manifest_id)
