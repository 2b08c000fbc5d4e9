-- feed rows
SELECT p.poll, CAST(count(w.poll) AS BIGINT) AS road_disruption_count, coalesce(avg(w.sev_weight), 0.0) AS severity_index
FROM feed_polls p LEFT JOIN weighted w USING (poll)
GROUP BY p.poll
