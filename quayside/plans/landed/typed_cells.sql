WITH numbered_members AS (
    SELECT *, row_number() OVER (ORDER BY landed_members) AS row_no FROM landed_members
), cells AS (
    SELECT 'rides' AS table_name, *
    FROM ({{numbered_rides}}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_id, row_no))))
    UNION ALL
    SELECT 'members', *
    FROM numbered_members UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_id, row_no))))
)
SELECT *, trim(value, ' ') AS trimmed, coalesce(trimmed != '', false) AS filled,
    CASE lower(trimmed) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_boolean,
    CASE WHEN regexp_full_match(trimmed, '[+-]?\d+') THEN TRY_CAST(trimmed AS BIGINT) END AS as_bigint,
    CASE WHEN regexp_full_match(trimmed, '[+-]?\d+(\.\d+)?')
        THEN TRY_CAST(TRY_CAST(trimmed AS DECIMAL(30, 2)) AS DECIMAL(12, 2)) END AS as_decimal,
    CASE WHEN regexp_full_match(trimmed, '\d{4}-\d\d-\d\d') AND trimmed >= '0001'
        THEN TRY_CAST(trimmed AS DATE) END AS as_date,
    CASE WHEN regexp_full_match(trimmed, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND trimmed >= '0001'
        THEN TRY_CAST(trimmed AS TIMESTAMP) END AS as_timestamp
FROM cells
