WITH attempts AS (
    SELECT DISTINCT response_id, poll, feed, CAST(poll_time AS DATE) AS day,
           CASE WHEN status_code IS NULL THEN 'transport_error'
                WHEN status_code <> 200 THEN 'http_error'
                WHEN coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
                     AND NOT list_contains(list_transform(json_type(body, '$[*]'), lambda t: t = 'OBJECT'), false)
                THEN 'usable' ELSE 'bad_body' END AS outcome
    FROM api_responses
)
SELECT feed, day, outcome, CAST(count(*) AS BIGINT) AS attempts, CAST(count(DISTINCT poll) AS BIGINT) AS polls
FROM attempts GROUP BY feed, day, outcome
