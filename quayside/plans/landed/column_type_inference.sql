SELECT table_name, column_name, count(*) FILTER (filled) AS values_count,
    count(as_boolean) AS boolean_count, count(as_bigint) AS bigint_count, count(as_decimal) AS decimal_count,
    count(as_date) AS date_count, count(as_timestamp) AS timestamp_count,
    CASE WHEN values_count = 0 THEN 'varchar(255)'
        WHEN boolean_count >= 0.95 * values_count THEN 'boolean'
        WHEN bigint_count >= 0.95 * values_count THEN 'bigint'
        WHEN decimal_count >= 0.95 * values_count THEN 'decimal(12,2)'
        WHEN date_count >= 0.95 * values_count THEN 'date'
        WHEN timestamp_count >= 0.95 * values_count THEN 'timestamp'
        ELSE 'varchar(255)' END AS inferred_type
FROM ({{typed_cells}})
GROUP BY table_name, column_name
