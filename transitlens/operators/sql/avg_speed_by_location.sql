SELECT location, avg(speed_kmh) AS avg_speed, CAST(count(vehicle_id) AS BIGINT) AS vehicle_count
FROM gps_pings GROUP BY location ORDER BY avg_speed DESC NULLS LAST
