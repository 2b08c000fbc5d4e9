SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST((SELECT count(*) FROM (SELECT DISTINCT location FROM gps_pings)) AS BIGINT) AS distinct_locations,
       round(avg(speed_kmh), 2) AS avg_speed
FROM gps_pings
