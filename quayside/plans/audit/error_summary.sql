WITH events AS ({{audit_log_scan}})
SELECT evento,
    regexp_replace(regexp_replace(coalesce(error, message), $$'[^']*'|"[^"]*"$$, '?', 'g'), '[0-9]+', '#', 'g')
        AS pattern,
    count(*) AS events, count(DISTINCT execution_id) AS runs,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM events
WHERE coalesce(error, message) IS NOT NULL
GROUP BY evento, pattern
