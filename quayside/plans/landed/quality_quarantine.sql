WITH failures AS (
    SELECT row_no, list(rule_id ORDER BY rule_id) AS failed_rules
    FROM ({{rule_checks}})
    WHERE table_name = 'rides' AND severity = 'error' AND violated
    GROUP BY row_no
)
SELECT * EXCLUDE (row_no) FROM ({{numbered_rides}}) JOIN failures USING (row_no)
