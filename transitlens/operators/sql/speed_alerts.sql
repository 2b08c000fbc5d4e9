SELECT * FROM gps_pings WHERE speed_kmh > 70
