SELECT location, CAST(count(*) AS BIGINT) AS total_records, round(avg(speed_kmh), 2) AS avg_speed, max(speed_kmh) AS max_speed
FROM gps_pings GROUP BY location ORDER BY avg_speed DESC NULLS LAST
