-- feed rows
, reports AS (
    SELECT bikepoint_id, poll, arg_max("timestamp", pos) AS ts,
           arg_max(coalesce(bikes_available <= 3, false), pos) AS low
    FROM bike WHERE bikepoint_id IS NOT NULL GROUP BY bikepoint_id, poll
),
seq AS (
    SELECT *, lag(low) OVER (PARTITION BY bikepoint_id ORDER BY ts, poll) AS prev_low FROM reports
)
SELECT bikepoint_id, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE prev_low IS NOT NULL AND prev_low <> low) AS BIGINT) AS flips
FROM seq GROUP BY bikepoint_id
