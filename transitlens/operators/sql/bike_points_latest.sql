-- feed rows
SELECT bikepoint_id, poll AS last_seen_poll, name, lat, lon, bikes_available, empty_docks, docks_total,
       install_date, locked, temporary, "timestamp"
FROM bike WHERE bikepoint_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bikepoint_id ORDER BY "timestamp" DESC, poll DESC, pos DESC) = 1
