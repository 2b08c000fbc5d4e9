-- feed rows
, lifetimes AS (
    SELECT disruption_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
           arg_max(category, ("timestamp", poll, pos)) AS last_category
    FROM road WHERE disruption_id IS NOT NULL GROUP BY disruption_id
)
SELECT last_category AS category, CAST(count(*) AS BIGINT) AS disruptions,
       avg(epoch_us(last_seen) - epoch_us(first_seen)) / 3600000000.0 AS avg_hours,
       max(epoch_us(last_seen) - epoch_us(first_seen)) / 3600000000.0 AS max_hours
FROM lifetimes GROUP BY last_category
