SELECT CAST(row_number() OVER (ORDER BY avg_speed DESC NULLS LAST, vehicle_id ASC NULLS FIRST, location ASC NULLS FIRST) AS INTEGER) AS rank,
       vehicle_id, location, avg_speed, num_records
FROM (
    SELECT vehicle_id, location, round(avg(speed_kmh), 2) AS avg_speed, CAST(count(*) AS BIGINT) AS num_records
    FROM gps_pings GROUP BY vehicle_id, location
)
ORDER BY rank LIMIT 10
