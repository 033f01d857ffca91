SELECT column_name, count(as_decimal) AS values_count, count(value) - count(as_decimal) AS unfit_count,
    min(as_decimal) AS min_value, max(as_decimal) AS max_value,
    avg(as_decimal) AS mean, stddev_samp(as_decimal) AS stddev,
    quantile_disc(as_decimal, 0.25) AS p25, quantile_disc(as_decimal, 0.5) AS p50,
    quantile_disc(as_decimal, 0.75) AS p75
FROM ({{typed_cells}})
WHERE table_name = 'rides' AND column_name IN ('passengers', 'distance_km', 'fare', 'tip')
GROUP BY column_name
