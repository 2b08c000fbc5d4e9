-- feed rows
, known AS (
    SELECT poll, "timestamp",
           CASE WHEN road_disruption_count > 0 THEN road_disruption_severity_index END AS severity_index,
           CASE WHEN tube_lines_total > 0 THEN tube_delay_rate_pct END AS delay_rate_pct,
           CASE WHEN bike_stations_total > 0 THEN bike_stress_rate_pct END AS stress_rate_pct
    FROM scorecard
)
SELECT k.poll, k."timestamp",
       any_value(k.severity_index) AS severity_index, avg(b.severity_index) AS usual_severity_index,
       any_value(k.delay_rate_pct) AS delay_rate_pct, avg(b.delay_rate_pct) AS usual_delay_rate_pct,
       any_value(k.stress_rate_pct) AS stress_rate_pct, avg(b.stress_rate_pct) AS usual_stress_rate_pct
FROM known k LEFT JOIN known b ON b."timestamp" < k."timestamp" AND b."timestamp" >= k."timestamp" - INTERVAL 7 DAY
GROUP BY k.poll, k."timestamp"
