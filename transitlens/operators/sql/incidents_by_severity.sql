-- feed rows
SELECT poll, severity, CAST(count(*) AS BIGINT) AS incidents
FROM road GROUP BY poll, severity
ORDER BY poll, incidents DESC, severity ASC NULLS FIRST
