SELECT table_name, column_name, count(*) AS rows_count, count(*) - count(value) AS null_count,
    count(*) FILTER (trimmed = '') AS blank_count, count(DISTINCT value) AS distinct_count,
    CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length,
    min(value) AS min_value, max(value) AS max_value
FROM ({{typed_cells}})
GROUP BY table_name, column_name
