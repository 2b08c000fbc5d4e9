WITH pings AS (
    SELECT * FROM (SELECT * FROM gps_pings QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1)
    WHERE vehicle_id <> 'VEH_0000'
),
pairs AS (
    SELECT *, lead("timestamp") OVER w AS t2, lead(latitude) OVER w AS lat2, lead(longitude) OVER w AS lon2
    FROM pings WINDOW w AS (PARTITION BY vehicle_id ORDER BY "timestamp", ping_id)
),
legs AS (
    SELECT vehicle_id, CAST("timestamp" AS DATE) AS day, date_diff('microsecond', "timestamp", t2) / 3.6e9 AS hours,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat2 - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(lat2)) * pow(sin(radians(lon2 - longitude) / 2), 2)))) AS km
    FROM pairs
),
judged AS (SELECT *, hours > 0 AND hours <= 10 / 60.0e0 AND km <= 250 * hours AS counts FROM legs)
SELECT vehicle_id, day, count(*) AS pings, coalesce(sum(km) FILTER (counts), 0.0) AS distance_km,
       coalesce(sum(hours * 60) FILTER (counts), 0.0) AS active_minutes
FROM judged GROUP BY vehicle_id, day
