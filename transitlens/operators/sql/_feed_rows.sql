-- Shared CTEs: chosen responses, usable responses and the three feeds'
-- flattened rows, written for DuckDB over the landed tables.
WITH cand AS (
    SELECT DISTINCT response_id, poll, poll_time, feed, attempt, url, status_code, body
    FROM api_responses
    WHERE status_code = 200 OR status_code IS NULL
),
chosen AS (
    SELECT * FROM cand
    QUALIFY row_number() OVER (PARTITION BY poll, feed ORDER BY attempt, response_id) = 1
),
usable AS (
    SELECT *, CAST(json_array_length(body) AS INTEGER) AS n_items
    FROM chosen
    WHERE status_code = 200
      AND coalesce(json_valid(body), false)
      AND json_type(body) = 'ARRAY'
      AND NOT list_contains(list_transform(json_type(body, '$[*]'), lambda t: t = 'OBJECT'), false)
),
road_items AS (
    SELECT poll, poll_time, url,
           unnest(json_extract(body, '$[*]')) AS it,
           unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
    FROM usable WHERE feed = 'road'
),
road AS (
    SELECT poll,
           CAST(pos AS BIGINT) AS pos,
           nullif(it->>'id', '') AS disruption_id,
           nullif(it->>'category', '') AS category,
           nullif(it->>'severity', '') AS severity,
           nullif(it->>'location', '') AS location,
           nullif(it->>'comments', '') AS comments,
           CASE WHEN regexp_matches(it->>'lastModifiedTime',
                     '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$')
                THEN TRY_CAST(rtrim(it->>'lastModifiedTime', 'Z') AS TIMESTAMP) END AS last_modified,
           poll_time AS "timestamp",
           'TfL_RoadDisruption' AS data_source,
           url AS endpoint_used
    FROM road_items
),
line_items AS (
    SELECT poll, poll_time,
           unnest(json_extract(body, '$[*]')) AS ln,
           unnest(range(CAST(json_array_length(body) AS BIGINT))) AS lpos
    FROM usable WHERE feed = 'line'
),
line_entries AS (
    SELECT poll, poll_time, lpos, ln->>'id' AS id, ln->>'name' AS name,
           unnest(CASE WHEN json_type(ln->'lineStatuses') = 'ARRAY'
                       THEN json_extract(ln, '$.lineStatuses[*]') ELSE [] END) AS st,
           unnest(CASE WHEN json_type(ln->'lineStatuses') = 'ARRAY'
                       THEN range(CAST(json_array_length(ln->'lineStatuses') AS BIGINT)) ELSE [] END) AS spos
    FROM line_items
),
line AS (
    SELECT poll,
           CAST(row_number() OVER (PARTITION BY poll ORDER BY lpos, spos) - 1 AS BIGINT) AS pos,
           nullif(id, '') AS line_id,
           nullif(name, '') AS line_name,
           nullif(st->>'statusSeverityDescription', '') AS status,
           poll_time AS "timestamp",
           'TfL_LineStatus' AS data_source
    FROM line_entries
),
bike_items AS (
    SELECT poll, poll_time,
           unnest(json_extract(body, '$[*]')) AS it,
           unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
    FROM usable WHERE feed = 'bike'
),
bike_props AS (
    SELECT poll, poll_time, pos, it,
           CASE WHEN json_type(it->'additionalProperties') = 'ARRAY'
                THEN json_extract(it, '$.additionalProperties[*]') ELSE [] END AS props
    FROM bike_items
),
bike_raw AS (
    SELECT poll,
           CAST(pos AS BIGINT) AS pos,
           nullif(it->>'id', '') AS bikepoint_id,
           nullif(it->>'commonName', '') AS name,
           CASE WHEN json_type(it->'lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(it->>'lat' AS DOUBLE) END AS lat,
           CASE WHEN json_type(it->'lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(it->>'lon' AS DOUBLE) END AS lon,
           nullif(list_filter(props, lambda e: e->>'key' = 'NbBikes')[-1]->>'value', '') AS bikes_available,
           nullif(list_filter(props, lambda e: e->>'key' = 'NbEmptyDocks')[-1]->>'value', '') AS empty_docks,
           nullif(list_filter(props, lambda e: e->>'key' = 'NbDocks')[-1]->>'value', '') AS docks_total,
           nullif(list_filter(props, lambda e: e->>'key' = 'InstallDate')[-1]->>'value', '') AS install_date,
           nullif(list_filter(props, lambda e: e->>'key' = 'Locked')[-1]->>'value', '') AS locked,
           nullif(list_filter(props, lambda e: e->>'key' = 'Temporary')[-1]->>'value', '') AS temporary,
           poll_time AS "timestamp",
           'TfL_BikePoint' AS data_source
    FROM bike_props
),
bike AS (
    SELECT poll, pos, bikepoint_id, name, lat, lon,
           TRY_CAST(trunc(TRY_CAST(regexp_extract(bikes_available, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DECIMAL(38, 9))) AS INTEGER) AS bikes_available,
           TRY_CAST(trunc(TRY_CAST(regexp_extract(empty_docks, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DECIMAL(38, 9))) AS INTEGER) AS empty_docks,
           TRY_CAST(trunc(TRY_CAST(regexp_extract(docks_total, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DECIMAL(38, 9))) AS INTEGER) AS docks_total,
           install_date,
           CASE lower(locked) WHEN 'true' THEN true WHEN 'false' THEN false END AS locked,
           CASE lower(temporary) WHEN 'true' THEN true WHEN 'false' THEN false END AS temporary,
           "timestamp", data_source
    FROM bike_raw
),
weighted AS (
    SELECT *, CASE severity WHEN 'Severe' THEN 3.0e0 WHEN 'Serious' THEN 2.0e0 WHEN 'Moderate' THEN 1.5e0
                            WHEN 'Minor' THEN 1.0e0 WHEN 'Minimal' THEN 0.5e0 ELSE 0.5e0 END AS sev_weight
    FROM road
),
scorecard AS (
    SELECT p.poll,
           p.poll_time AS "timestamp",
           CAST(coalesce(r.n, 0) AS BIGINT) AS road_disruption_count,
           round(coalesce(r.idx, 0.0), 2) AS road_disruption_severity_index,
           CAST(coalesce(l.n, 0) AS BIGINT) AS tube_lines_total,
           CAST(coalesce(l.d, 0) AS BIGINT) AS tube_lines_delayed,
           round(CASE WHEN coalesce(l.n, 0) = 0 THEN 0.0 ELSE 100.0e0 * l.d / l.n END, 2) AS tube_delay_rate_pct,
           CAST(coalesce(b.n, 0) AS BIGINT) AS bike_stations_total,
           CAST(coalesce(b.low, 0) AS BIGINT) AS bike_stations_low_supply,
           round(CASE WHEN coalesce(b.n, 0) = 0 THEN 0.0 ELSE 100.0e0 * b.low / b.n END, 2) AS bike_stress_rate_pct
    FROM feed_polls p
    LEFT JOIN (SELECT poll, count(*) AS n, avg(sev_weight) AS idx FROM weighted GROUP BY poll) r USING (poll)
    LEFT JOIN (SELECT poll, count(*) AS n,
                      count_if(status IS NOT NULL AND status NOT IN ('Good Service', 'Planned Closure')) AS d
               FROM line GROUP BY poll) l USING (poll)
    LEFT JOIN (SELECT poll, count(*) AS n, count_if(bikes_available <= 3) AS low FROM bike GROUP BY poll) b USING (poll)
)
