-- feed rows
, seen AS (
    SELECT disruption_id AS id, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
           max(struct_pack(t := "timestamp", poll := poll, pos := pos, comments := comments)).comments AS comments
    FROM road WHERE disruption_id IS NOT NULL GROUP BY 1
),
places AS (
    SELECT nullif(it->>'id', '') AS id, arg_max(coalesce(it->>'point', ''), (poll_time, poll, pos)) AS point
    FROM road_items WHERE nullif(it->>'id', '') IS NOT NULL GROUP BY 1
),
known AS (
    SELECT seen.*, TRY_CAST(split_part(trim(point, '[] '), ',', 1) AS DOUBLE) AS lon, TRY_CAST(split_part(trim(point, '[] '), ',', 2) AS DOUBLE) AS lat
    FROM seen JOIN places USING (id) WHERE comments IS NOT NULL
),
near AS (
    SELECT b.id, a.id AS previous_id, a.last_seen, a.comments AS before, b.comments
    FROM known a JOIN known b ON b.first_seen > a.last_seen AND b.first_seen <= a.last_seen + INTERVAL 7 DAYS
    WHERE 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(a.lat - b.lat) / 2), 2)
              + cos(radians(b.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) <= 1000
),
steps AS (
    SELECT id, previous_id FROM near
    WHERE levenshtein(comments, before) <= 0.2 * greatest(length(comments), length(before))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_seen DESC, levenshtein(comments, before), previous_id) = 1
),
-- Eight steps back are more than four weeks of works take.
chains AS (
    SELECT s0.id, s0.previous_id, coalesce(s7.previous_id, s6.previous_id, s5.previous_id, s4.previous_id, s3.previous_id, s2.previous_id, s1.previous_id,
                                           s0.previous_id) AS original_id
    FROM steps s0 LEFT JOIN steps s1 ON s1.id = s0.previous_id LEFT JOIN steps s2 ON s2.id = s1.previous_id
         LEFT JOIN steps s3 ON s3.id = s2.previous_id LEFT JOIN steps s4 ON s4.id = s3.previous_id LEFT JOIN steps s5 ON s5.id = s4.previous_id
         LEFT JOIN steps s6 ON s6.id = s5.previous_id LEFT JOIN steps s7 ON s7.id = s6.previous_id
)
SELECT chains.id AS disruption_id, previous_id, original_id, first_seen AS original_first_seen
FROM chains JOIN seen ON seen.id = original_id
