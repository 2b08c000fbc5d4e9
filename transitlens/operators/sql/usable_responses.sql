-- feed rows
SELECT poll, feed, response_id, url, body, n_items FROM usable
