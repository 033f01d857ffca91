SELECT load_id,
    max(as_bigint) FILTER (column_name = 'ride_id') AS ride_id,
    max(as_bigint) FILTER (column_name = 'member_id') AS member_id,
    max(value) FILTER (column_name = 'office_code') AS office_code,
    max(as_timestamp) FILTER (column_name = 'pickup_at') AS pickup_at,
    max(as_timestamp) FILTER (column_name = 'dropoff_at') AS dropoff_at,
    max(as_bigint) FILTER (column_name = 'passengers') AS passengers,
    max(as_decimal) FILTER (column_name = 'distance_km') AS distance_km,
    max(value) FILTER (column_name = 'payment_type') AS payment_type,
    max(as_decimal) FILTER (column_name = 'fare') AS fare,
    max(as_decimal) FILTER (column_name = 'tip') AS tip,
    max(as_boolean) FILTER (column_name = 'prepaid') AS prepaid,
    max(value) FILTER (column_name = 'remark') AS remark
FROM ({{typed_cells}})
WHERE table_name = 'rides'
GROUP BY load_id, row_no
HAVING bool_and(value IS NULL OR CASE
    WHEN column_name IN ('ride_id', 'member_id', 'passengers') THEN as_bigint IS NOT NULL
    WHEN column_name IN ('pickup_at', 'dropoff_at') THEN as_timestamp IS NOT NULL
    WHEN column_name IN ('distance_km', 'fare', 'tip') THEN as_decimal IS NOT NULL
    WHEN column_name = 'prepaid' THEN as_boolean IS NOT NULL
    ELSE true END)
