SELECT location, avg(speed_kmh) AS avg_speed FROM gps_pings GROUP BY location ORDER BY location ASC NULLS FIRST
