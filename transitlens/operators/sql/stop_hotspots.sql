WITH RECURSIVE standing AS (
    SELECT CAST(floor(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 20)) * 1000) AS BIGINT) AS lat,
           CAST(floor(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 20)) * 1000) AS BIGINT) AS lon, vehicle_id, latitude, longitude
    FROM (SELECT * FROM gps_pings QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1)
    WHERE vehicle_id <> 'VEH_0000' AND speed_kmh = 0
),
busy AS (SELECT lat, lon FROM standing GROUP BY lat, lon HAVING count(DISTINCT vehicle_id) >= 2),
reached AS (
    SELECT lat, lon, lat AS from_lat, lon AS from_lon FROM busy
    UNION
    SELECT b.lat, b.lon, r.from_lat, r.from_lon FROM reached r JOIN busy b ON abs(b.lat - r.lat) <= 1 AND abs(b.lon - r.lon) <= 1
),
areas AS (SELECT lat, lon, min((from_lat, from_lon)) AS first FROM reached GROUP BY lat, lon)
SELECT first[1] AS cell_lat, first[2] AS cell_lon, count(DISTINCT (lat, lon)) AS cells, count(*) AS standing_pings,
       count(DISTINCT vehicle_id) AS vehicles, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM areas JOIN standing USING (lat, lon)
GROUP BY first
