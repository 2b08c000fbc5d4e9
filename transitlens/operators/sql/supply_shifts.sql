-- feed rows
, reports AS (
    SELECT bikepoint_id, poll, "timestamp", CAST(bikes_available AS DOUBLE) AS bikes
    FROM bike WHERE bikepoint_id IS NOT NULL AND bikes_available IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bikepoint_id, poll ORDER BY pos DESC) = 1
),
splits AS (
    SELECT bikepoint_id, poll, "timestamp", count(*) OVER a AS n1, count(*) OVER b AS n2, avg(bikes) OVER a AS avg_before, avg(bikes) OVER b AS avg_after,
           var_pop(bikes) OVER a * count(*) OVER a + var_pop(bikes) OVER b * count(*) OVER b AS error,
           var_pop(bikes) OVER (PARTITION BY bikepoint_id) * count(*) OVER (PARTITION BY bikepoint_id) AS undivided
    FROM reports
    WINDOW a AS (PARTITION BY bikepoint_id ORDER BY "timestamp", poll ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           b AS (PARTITION BY bikepoint_id ORDER BY "timestamp", poll ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
fitting AS (SELECT *, min(error) OVER (PARTITION BY bikepoint_id) AS least FROM splits WHERE n1 >= 2 AND n2 >= 2)
SELECT bikepoint_id, poll AS shift_poll, "timestamp" AS shift_time, avg_before, avg_after, 1 - error / undivided AS clarity
FROM fitting WHERE error <= least + undivided * 1e-9 AND undivided > 0
QUALIFY row_number() OVER (PARTITION BY bikepoint_id ORDER BY "timestamp", poll) = 1 AND abs(avg_before - avg_after) > 1e-9
