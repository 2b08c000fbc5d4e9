-- feed rows
, items AS (
    SELECT feed, poll, CAST(poll_time AS DATE) AS day, unnest(json_extract(body, '$[*]')) AS it,
           unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
    FROM usable
),
top AS (SELECT feed, poll, day, pos, it, unnest(json_keys(it)) AS field FROM items),
named AS (
    SELECT feed, poll, day, pos, unnest(json_extract(it, '$.additionalProperties[*]')) AS p FROM items WHERE feed = 'bike'
),
fields AS (
    SELECT feed, poll, day, pos, field, json_extract(it, '$."' || field || '"') AS v FROM top
    UNION ALL
    SELECT feed, poll, day, pos, 'additionalProperties.' || (p->>'key'), p->'value' FROM named WHERE p->>'key' IS NOT NULL
),
per_item AS (
    SELECT feed, poll, day, pos, field, bool_or(v IS NOT NULL AND CAST(v AS VARCHAR) NOT IN ('null', '""', '[]')) AS filled
    FROM fields GROUP BY ALL
),
counts AS (SELECT feed, day, field, count(*) AS present, count_if(filled) AS filled FROM per_item GROUP BY ALL),
days AS (SELECT feed, day, count(*) AS items FROM items GROUP BY ALL),
names AS (SELECT DISTINCT feed, field FROM counts)
SELECT feed, day, field, items, coalesce(present, 0) AS present, CAST(coalesce(filled, 0) AS BIGINT) AS filled
FROM days JOIN names USING (feed) LEFT JOIN counts USING (feed, day, field)
