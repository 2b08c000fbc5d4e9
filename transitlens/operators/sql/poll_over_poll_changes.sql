-- feed rows
, road_polls AS (
    SELECT poll, lag(poll) OVER (ORDER BY poll_time, poll) AS previous_poll
    FROM usable WHERE feed = 'road'
),
ids AS (SELECT DISTINCT poll, disruption_id, arg_max(severity, pos) OVER (PARTITION BY poll, disruption_id) AS severity
        FROM road WHERE disruption_id IS NOT NULL)
SELECT rp.poll, rp.previous_poll,
       CAST((SELECT count(*) FROM ids c WHERE c.poll = rp.poll) AS BIGINT) AS disruptions,
       CAST((SELECT count(*) FROM ids c WHERE c.poll = rp.poll
              AND NOT EXISTS (SELECT 1 FROM ids p WHERE p.poll = rp.previous_poll AND p.disruption_id = c.disruption_id)) AS BIGINT) AS added,
       CAST((SELECT count(*) FROM ids p WHERE p.poll = rp.previous_poll
              AND NOT EXISTS (SELECT 1 FROM ids c WHERE c.poll = rp.poll AND c.disruption_id = p.disruption_id)) AS BIGINT) AS removed,
       CAST((SELECT count(*) FROM ids c JOIN ids p ON p.disruption_id = c.disruption_id
              WHERE c.poll = rp.poll AND p.poll = rp.previous_poll AND c.severity IS DISTINCT FROM p.severity) AS BIGINT) AS severity_changed
FROM road_polls rp
