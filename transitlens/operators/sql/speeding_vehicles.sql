WITH once AS (
    SELECT * FROM gps_pings QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1
)
SELECT vehicle_id, CAST(count(*) AS BIGINT) AS pings, CAST(coalesce(count_if(speed_kmh > 70), 0) AS BIGINT) AS alert_pings,
       round(100.0e0 * coalesce(count_if(speed_kmh > 70), 0) / count(*), 2) AS alert_pct, max(speed_kmh) AS max_speed
FROM once GROUP BY vehicle_id
