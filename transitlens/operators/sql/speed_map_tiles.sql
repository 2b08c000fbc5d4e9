WITH pings AS (
    SELECT latitude, longitude, CASE WHEN speed_kmh BETWEEN 0 AND 250 THEN speed_kmh END AS speed_kmh
    FROM (SELECT * FROM gps_pings QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1)
    WHERE vehicle_id <> 'VEH_0000' AND latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180
)
SELECT zoom, CAST(floor((longitude + 180) / 360 * pow(2, zoom)) AS BIGINT) AS x,
       CAST(floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * pow(2, zoom)) AS BIGINT) AS y,
       count(*) AS pings, avg(speed_kmh) AS avg_speed
FROM pings, (SELECT CAST(unnest(range(8, 17)) AS INTEGER) AS zoom)
GROUP BY ALL
