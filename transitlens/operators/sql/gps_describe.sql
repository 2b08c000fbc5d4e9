WITH s AS (
    SELECT count(speed_kmh) AS cs, avg(speed_kmh) AS ms, stddev_samp(speed_kmh) AS ss, min(speed_kmh) AS mins, max(speed_kmh) AS maxs,
           count(latitude) AS cla, avg(latitude) AS mla, stddev_samp(latitude) AS sla, min(latitude) AS minla, max(latitude) AS maxla,
           count(longitude) AS clo, avg(longitude) AS mlo, stddev_samp(longitude) AS slo, min(longitude) AS minlo, max(longitude) AS maxlo
    FROM gps_pings
)
SELECT 'count' AS summary, CAST(cs AS DOUBLE) AS speed_kmh, CAST(cla AS DOUBLE) AS latitude, CAST(clo AS DOUBLE) AS longitude FROM s
UNION ALL SELECT 'mean', ms, mla, mlo FROM s
UNION ALL SELECT 'stddev', ss, sla, slo FROM s
UNION ALL SELECT 'min', mins, minla, minlo FROM s
UNION ALL SELECT 'max', maxs, maxla, maxlo FROM s
