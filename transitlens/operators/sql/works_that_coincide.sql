-- feed rows
, places AS (
    SELECT nullif(it->>'id', '') AS id, arg_max(coalesce(it->>'point', ''), (poll_time, poll, pos)) AS point
    FROM road_items WHERE nullif(it->>'id', '') IS NOT NULL GROUP BY 1
),
located AS (
    SELECT id, TRY_CAST(split_part(trim(point, '[] '), ',', 1) AS DOUBLE) AS lon, TRY_CAST(split_part(trim(point, '[] '), ',', 2) AS DOUBLE) AS lat
    FROM places
),
pairs AS (
    SELECT a.id AS disruption_a, b.id AS disruption_b,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(a.lat - b.lat) / 2), 2)
               + cos(radians(b.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) AS distance_m
    FROM located a JOIN located b ON a.id < b.id
),
listed AS (SELECT DISTINCT disruption_id, poll, "timestamp" FROM road)
SELECT disruption_a, disruption_b, any_value(distance_m) AS distance_m, count(*) AS polls_together,
       min(x."timestamp") AS first_together, max(x."timestamp") AS last_together
FROM pairs JOIN listed x ON x.disruption_id = disruption_a JOIN listed y ON y.disruption_id = disruption_b AND y.poll = x.poll
WHERE distance_m <= 500
GROUP BY disruption_a, disruption_b
