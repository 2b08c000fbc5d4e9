-- feed rows
SELECT poll, pos, data_source, "timestamp", disruption_id, category, severity, location, comments,
       last_modified, endpoint_used, NULL::VARCHAR AS line_id, NULL::VARCHAR AS line_name, NULL::VARCHAR AS status
FROM road
UNION ALL
SELECT poll, pos, data_source, "timestamp", NULL, NULL, NULL, NULL, NULL, NULL::TIMESTAMP, NULL, line_id, line_name, status
FROM line WHERE poll NOT IN (SELECT poll FROM road)
