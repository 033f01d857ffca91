WITH completions AS (
    SELECT execution_id FROM ({{audit/audit_log_scan}}) WHERE evento = 'process_complete'
), unfinished AS (
    SELECT load_id FROM load_log ANTI JOIN completions USING (execution_id) WHERE table_name = 'rides'
)
SELECT * FROM landed_rides ANTI JOIN unfinished USING (load_id)
