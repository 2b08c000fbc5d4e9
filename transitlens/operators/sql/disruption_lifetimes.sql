-- feed rows
SELECT disruption_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       CAST(count(DISTINCT poll) AS BIGINT) AS polls_seen,
       arg_max(severity, ("timestamp", poll, pos)) AS last_severity,
       arg_max(category, ("timestamp", poll, pos)) AS last_category,
       max(sev_weight) AS max_sev_weight
FROM weighted WHERE disruption_id IS NOT NULL
GROUP BY disruption_id
