WITH first_landing AS (
    SELECT * FROM gps_pings
    QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1
),
once AS (SELECT * FROM first_landing WHERE vehicle_id IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                     OR "timestamp" - lag("timestamp") OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS starts
    FROM once WINDOW w AS (PARTITION BY vehicle_id ORDER BY "timestamp", ping_id)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY vehicle_id ORDER BY "timestamp", ping_id) AS session FROM marked
)
SELECT vehicle_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       CAST(count(*) AS BIGINT) AS pings, avg(speed_kmh) AS avg_speed, max(speed_kmh) AS max_speed
FROM numbered GROUP BY vehicle_id, session
