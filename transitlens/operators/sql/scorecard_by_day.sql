-- feed rows
SELECT CAST("timestamp" AS DATE) AS day, CAST(count(*) AS BIGINT) AS polls,
       avg(road_disruption_severity_index) AS avg_severity_index,
       avg(tube_delay_rate_pct) AS avg_delay_rate_pct,
       avg(bike_stress_rate_pct) AS avg_stress_rate_pct,
       max(tube_delay_rate_pct) AS max_delay_rate_pct,
       CAST(sum(road_disruption_count) AS BIGINT) AS disruptions
FROM scorecard GROUP BY 1
