SELECT * EXCLUDE (load_id), count(*) AS copies, count(DISTINCT load_id) AS loads, min(load_id) AS first_load_id
FROM landed_rides
GROUP BY ALL
HAVING copies >= 2
