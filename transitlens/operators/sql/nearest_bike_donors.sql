-- feed rows
, placed AS (SELECT * FROM bike WHERE lat IS NOT NULL AND lon IS NOT NULL),
pairs AS (
    SELECT n.poll, n.pos, n.bikepoint_id, n.name, n.bikes_available, d.bikepoint_id AS donor_id,
           d.bikes_available AS donor_bikes, d.pos AS donor_pos,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(d.lat - n.lat) / 2), 2)
               + cos(radians(n.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - n.lon) / 2), 2)))) AS distance_m
    FROM placed n LEFT JOIN placed d
      ON d.poll = n.poll AND d.bikes_available > 3 AND d.bikes_available > d.docks_total / 2.0
    WHERE n.bikes_available <= 3
)
SELECT poll, pos, bikepoint_id, name, bikes_available, donor_id, donor_bikes, distance_m
FROM pairs QUALIFY row_number() OVER (PARTITION BY poll, pos ORDER BY distance_m, donor_pos) = 1
