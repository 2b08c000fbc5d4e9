-- feed rows
, feeds AS (SELECT unnest(['road', 'line', 'bike']) AS feed),
counted AS (
    SELECT poll, 'road' AS feed, count(*) AS n FROM road GROUP BY poll
    UNION ALL SELECT poll, 'line', count(*) FROM line GROUP BY poll
    UNION ALL SELECT poll, 'bike', count(*) FROM bike_raw GROUP BY poll
)
SELECT p.poll, f.feed, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM feed_polls p CROSS JOIN feeds f LEFT JOIN counted c ON c.poll = p.poll AND c.feed = f.feed
