WITH once AS (
    SELECT * FROM gps_pings QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1
)
SELECT location, date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS pings, avg(speed_kmh) AS avg_speed, max(speed_kmh) AS max_speed
FROM once GROUP BY location, window_start, window_end
