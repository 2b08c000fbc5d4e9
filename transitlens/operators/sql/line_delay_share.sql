-- feed rows
SELECT line_id, CAST(count(*) AS BIGINT) AS status_rows,
       CAST(count_if(status IS NOT NULL AND status NOT IN ('Good Service', 'Planned Closure')) AS BIGINT) AS delayed_rows,
       round(100.0e0 * count_if(status IS NOT NULL AND status NOT IN ('Good Service', 'Planned Closure')) / count(*), 2) AS delayed_pct,
       CAST(count(DISTINCT poll) AS BIGINT) AS polls
FROM line WHERE line_id IS NOT NULL GROUP BY line_id
