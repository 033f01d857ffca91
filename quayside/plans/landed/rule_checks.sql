WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) AS copies FROM ({{typed_cells}})
)
SELECT rule_id, kind, severity, table_name, load_id, row_no,
    CASE WHEN kind = 'required' THEN NOT filled ELSE filled AND coalesce(
        CASE kind
            WHEN 'unique' THEN copies > 1
            WHEN 'range' THEN as_decimal IS NULL OR as_decimal < min_value OR as_decimal > max_value
            WHEN 'allowed' THEN NOT list_contains(allowed_values, value)
            WHEN 'like' THEN value NOT LIKE like_pattern
            WHEN 'type' THEN CASE data_type
                WHEN 'boolean' THEN as_boolean IS NULL
                WHEN 'bigint' THEN as_bigint IS NULL
                WHEN 'decimal(12,2)' THEN as_decimal IS NULL
                WHEN 'date' THEN as_date IS NULL
                WHEN 'timestamp' THEN as_timestamp IS NULL
                ELSE length(value) > TRY_CAST(regexp_extract(data_type, '^varchar\((\d+)\)$', 1) AS BIGINT)
            END
        END, false) END AS violated
FROM quality_rules JOIN cells USING (table_name, column_name)
