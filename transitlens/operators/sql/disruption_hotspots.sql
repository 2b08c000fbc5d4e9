-- feed rows
SELECT CAST(date_trunc('week', "timestamp") AS DATE) AS week_start, location,
       CAST(count(DISTINCT poll) AS BIGINT) AS polls, CAST(count(DISTINCT disruption_id) AS BIGINT) AS disruptions
FROM road WHERE location IS NOT NULL
GROUP BY 1, 2
ORDER BY week_start, polls DESC, location
