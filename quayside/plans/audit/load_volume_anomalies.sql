WITH events AS ({{ordered_events}}),
centred AS (
    SELECT *, median(CAST(rows_inserted AS DOUBLE)) OVER (PARTITION BY schema_name, table_name) AS median_rows
    FROM events
    WHERE success AND table_name IS NOT NULL AND rows_inserted IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY schema_name, table_name) >= 5
)
SELECT log_path, line_no, schema_name, table_name, rows_inserted, median_rows,
    median(abs(rows_inserted - median_rows)) OVER (PARTITION BY schema_name, table_name) AS mad_rows,
    CASE WHEN rows_inserted < median_rows THEN 'low' ELSE 'high' END AS direction
FROM centred
QUALIFY abs(rows_inserted - median_rows) > 5 * mad_rows
