-- feed rows
SELECT bikepoint_id, CAST(count(*) AS BIGINT) AS reports, avg(bikes_available) AS avg_bikes,
       CAST(coalesce(count_if(bikes_available <= 3), 0) AS BIGINT) AS low_supply_reports,
       round(100.0e0 * coalesce(count_if(bikes_available <= 3), 0) / count(*), 2) AS low_supply_pct
FROM bike WHERE bikepoint_id IS NOT NULL GROUP BY bikepoint_id
