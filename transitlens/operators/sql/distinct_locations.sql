SELECT CAST(count(*) AS BIGINT) AS distinct_locations FROM (SELECT DISTINCT location FROM gps_pings)
