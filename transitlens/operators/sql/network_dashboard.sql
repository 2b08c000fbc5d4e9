-- feed rows
, traffic AS (
    SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles,
           avg(CASE WHEN speed_kmh BETWEEN 0 AND 250 THEN speed_kmh END) AS avg_speed,
           count(*) FILTER (speed_kmh > 70 AND speed_kmh <= 250) AS speed_alerts
    FROM (SELECT * FROM gps_pings QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1)
    WHERE vehicle_id <> 'VEH_0000'
    GROUP BY ALL
),
seen AS (SELECT date_trunc('hour', poll_time) AS hour FROM feed_polls UNION SELECT hour FROM traffic),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM seen),
states AS (
    SELECT u.feed, s.* FROM scorecard s JOIN usable u ON u.poll = s.poll
    QUALIFY row_number() OVER (PARTITION BY u.feed, s."timestamp" ORDER BY s.poll DESC) = 1
),
road_states AS (SELECT * FROM states WHERE feed = 'road'),
line_states AS (SELECT * FROM states WHERE feed = 'line'),
bike_states AS (SELECT * FROM states WHERE feed = 'bike')
SELECT CAST(h.hour AS TIMESTAMP) AS hour,
       r."timestamp" AS road_as_of, r.road_disruption_count, r.road_disruption_severity_index,
       l."timestamp" AS line_as_of, l.tube_lines_delayed, l.tube_delay_rate_pct,
       b."timestamp" AS bike_as_of, b.bike_stations_low_supply, b.bike_stress_rate_pct,
       coalesce(t.pings, 0) AS pings, coalesce(t.vehicles, 0) AS vehicles, t.avg_speed, coalesce(t.speed_alerts, 0) AS speed_alerts
FROM hours h
ASOF LEFT JOIN road_states r ON r."timestamp" < h.hour + INTERVAL 1 HOUR
ASOF LEFT JOIN line_states l ON l."timestamp" < h.hour + INTERVAL 1 HOUR
ASOF LEFT JOIN bike_states b ON b."timestamp" < h.hour + INTERVAL 1 HOUR
LEFT JOIN traffic t ON t.hour = h.hour
