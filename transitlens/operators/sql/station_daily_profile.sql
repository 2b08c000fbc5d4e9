-- feed rows
SELECT bikepoint_id, CAST(hour("timestamp") AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS reports,
       avg(bikes_available) AS avg_bikes
FROM bike WHERE bikepoint_id IS NOT NULL
GROUP BY 1, 2
