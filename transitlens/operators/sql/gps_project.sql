SELECT "timestamp", vehicle_id, location, speed_kmh FROM gps_pings
