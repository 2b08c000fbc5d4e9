WITH once AS (
    SELECT * FROM gps_pings QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1
)
SELECT location, date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS pings, CAST(coalesce(count_if(speed_kmh > 70), 0) AS BIGINT) AS alert_pings,
       round(100.0e0 * coalesce(count_if(speed_kmh > 70), 0) / count(*), 2) AS alert_pct
FROM once GROUP BY location, window_start, window_end
