-- feed rows
SELECT poll, road_disruption_count AS disruptions, tube_lines_delayed AS delayed_lines,
       bike_stations_total AS bike_stations
FROM scorecard
