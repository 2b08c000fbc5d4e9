SELECT round(avg(speed_kmh), 2) AS avg_speed FROM gps_pings
