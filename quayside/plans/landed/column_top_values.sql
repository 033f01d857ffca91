SELECT table_name, column_name,
    CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value) AS INTEGER) AS place,
    value, count(*) AS rows_count
FROM ({{typed_cells}})
WHERE value IS NOT NULL
GROUP BY table_name, column_name, value
QUALIFY place <= 10
