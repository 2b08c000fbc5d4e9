SELECT CAST(row_number() OVER (ORDER BY "timestamp", ping_id, received_at) AS INTEGER) AS rank,
       "timestamp", vehicle_id, location, speed_kmh
FROM gps_pings WHERE speed_kmh > 70
ORDER BY "timestamp", ping_id, received_at
LIMIT 10
