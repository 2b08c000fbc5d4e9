-- feed rows
, road_polls AS (
    SELECT poll, poll_time, row_number() OVER (ORDER BY poll_time, poll) AS k,
           lead(poll_time) OVER (ORDER BY poll_time, poll) AS next_time
    FROM usable WHERE feed = 'road'
),
states AS (
    SELECT r.*, k, poll_time, next_time, (category, severity, location, comments, last_modified) AS state
    FROM road r JOIN road_polls USING (poll) WHERE disruption_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY poll, disruption_id ORDER BY pos DESC) = 1
),
marked AS (
    SELECT *, lag(k) OVER w IS DISTINCT FROM k - 1 OR lag(state) OVER w IS DISTINCT FROM state AS opens
    FROM states WINDOW w AS (PARTITION BY disruption_id ORDER BY k)
),
runs AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY disruption_id ORDER BY k) AS run FROM marked)
SELECT disruption_id, arg_min(poll, k) AS first_poll, min(poll_time) AS valid_from,
       arg_max((next_time,), k)[1] AS valid_to, any_value(category) AS category, any_value(severity) AS severity,
       any_value(location) AS location, any_value(comments) AS comments, any_value(last_modified) AS last_modified
FROM runs GROUP BY disruption_id, run
