SELECT rule_id, r.table_name, r.column_name, r.kind, r.severity,
    count(row_no) AS rows_checked, count(*) FILTER (violated) AS violations,
    CASE WHEN rows_checked = 0 THEN 'invalid' WHEN violations = 0 THEN 'passed' ELSE 'failed' END AS status
FROM quality_rules r LEFT JOIN ({{rule_checks}}) USING (rule_id)
GROUP BY 1, 2, 3, 4, 5
