SELECT ping_id, CAST("timestamp" AS DATE) AS day, "timestamp", latitude, longitude,
       CASE WHEN speed_kmh BETWEEN 0 AND 250 THEN speed_kmh END AS speed_kmh, vehicle_id,
       nullif(translate(trim(location, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS location,
       received_at
FROM (SELECT * FROM gps_pings QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1)
WHERE vehicle_id <> 'VEH_0000'
