-- feed rows
SELECT poll, status, CAST(count(*) AS BIGINT) AS line_count
FROM line GROUP BY poll, status
ORDER BY poll, line_count DESC, status ASC NULLS FIRST
