-- feed rows
, alerts AS (
    SELECT * FROM gps_pings QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1 AND speed_kmh > 70
),
states AS (SELECT s.* FROM scorecard s JOIN usable u ON u.poll = s.poll AND u.feed = 'road')
SELECT a.ping_id, a."timestamp", a.vehicle_id, a.location, a.speed_kmh, s.poll, s."timestamp" AS poll_time,
       s.road_disruption_count, s.road_disruption_severity_index
FROM alerts a LEFT JOIN states s ON s."timestamp" <= a."timestamp"
QUALIFY row_number() OVER (PARTITION BY a.ping_id ORDER BY s."timestamp" DESC NULLS LAST, s.poll DESC) = 1
