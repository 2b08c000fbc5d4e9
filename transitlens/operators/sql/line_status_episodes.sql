-- feed rows
, line_polls AS (
    SELECT poll, poll_time, row_number() OVER (ORDER BY poll_time, poll) AS k FROM usable WHERE feed = 'line'
),
sets AS (
    SELECT l.poll, l.line_id, array_to_string(list_sort(list(DISTINCT coalesce(l.status, ''))), ' + ') AS status_set
    FROM line l WHERE l.line_id IS NOT NULL GROUP BY l.poll, l.line_id
),
entries AS (
    SELECT s.*, lp.poll_time, lp.k,
           lag(lp.k) OVER (PARTITION BY s.line_id ORDER BY lp.k) AS prev_k,
           lag(s.status_set) OVER (PARTITION BY s.line_id ORDER BY lp.k) AS prev_set
    FROM sets s JOIN line_polls lp USING (poll)
),
runs AS (
    SELECT *, sum(CASE WHEN prev_k IS NULL OR prev_k <> k - 1 OR prev_set <> status_set THEN 1 ELSE 0 END)
              OVER (PARTITION BY line_id ORDER BY k) AS run
    FROM entries
)
SELECT line_id, any_value(status_set) AS status_set, arg_min(poll, k) AS first_poll, arg_max(poll, k) AS last_poll,
       min(poll_time) AS start_time, max(poll_time) AS end_time, CAST(count(*) AS BIGINT) AS polls
FROM runs GROUP BY line_id, run
