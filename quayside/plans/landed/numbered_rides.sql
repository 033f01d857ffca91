SELECT *, row_number() OVER (ORDER BY landed_rides) AS row_no FROM landed_rides
