-- feed rows
SELECT poll, feed, response_id, attempt, url, status_code, body FROM chosen
