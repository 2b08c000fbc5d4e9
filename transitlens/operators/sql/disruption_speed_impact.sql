-- feed rows
, places AS (
    SELECT nullif(it->>'id', '') AS disruption_id, min(poll_time) AS listed_from, max(poll_time) AS listed_to,
           arg_max(coalesce(it->>'point', ''), (poll_time, poll, pos)) AS point
    FROM road_items WHERE nullif(it->>'id', '') IS NOT NULL GROUP BY 1
),
located AS (
    SELECT *, TRY_CAST(split_part(trim(point, '[] '), ',', 1) AS DOUBLE) AS lon,
           TRY_CAST(split_part(trim(point, '[] '), ',', 2) AS DOUBLE) AS lat
    FROM places
),
pings AS (SELECT * FROM gps_pings QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1),
near AS (
    SELECT disruption_id, speed_kmh, "timestamp" BETWEEN listed_from AND listed_to AS listed
    FROM located JOIN pings ON latitude BETWEEN lat - 0.005 AND lat + 0.005
    WHERE speed_kmh BETWEEN 0 AND 250
      AND 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(latitude - lat) / 2), 2)
          + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)))) <= 500
)
SELECT disruption_id, count(*) FILTER (listed) AS pings_listed, avg(speed_kmh) FILTER (listed) AS avg_speed_listed,
       count(*) FILTER (NOT listed) AS pings_other, avg(speed_kmh) FILTER (NOT listed) AS avg_speed_other
FROM located LEFT JOIN near USING (disruption_id)
WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY disruption_id
