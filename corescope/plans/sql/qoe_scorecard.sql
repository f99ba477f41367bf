-- Per subscriber (without 'imsi-'), service and UTC day: volume, success ratio, interpolated median and p95 time, breach ratio.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM telemetry_feed
  WHERE contains(topic, 'ue-sessions') AND NOT contains(topic, 'container-metrics')
), s AS (
  SELECT coalesce(make_timestamptz(CAST(round(CAST(json_extract(value, '$.timestamp') AS DOUBLE) * 1000000) AS BIGINT)), "timestamp") AS ts,
    value->>'$.imsi' AS imsi, value->>'$.service' AS service,
    CAST(json_extract(value, '$.response_code') AS BIGINT) AS code,
    CAST(json_extract(value, '$.response_time') AS DOUBLE) AS time
  FROM r
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND coalesce(json_type(value, '$.response_code') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
    AND coalesce(json_type(value, '$.response_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
), j AS (
  SELECT s.*, CASE WHEN code IS NULL THEN NULL ELSE code BETWEEN 200 AND 399 END AS success,
    CASE WHEN l.max_response_time IS NULL OR code IS NULL OR time IS NULL THEN NULL
         ELSE NOT (code BETWEEN 200 AND 399) OR time > l.max_response_time END AS breached
  FROM s LEFT JOIN service_levels l ON s.service = l.service
)
SELECT regexp_replace(imsi, '^imsi-', '') AS imsi, service, CAST(ts AS DATE) AS day, count(*) AS sessions,
  CASE WHEN count(success) > 0 THEN count(*) FILTER (WHERE success) / count(success) END AS success_ratio,
  quantile_cont(time, 0.5) AS median_time, quantile_cont(time, 0.95) AS p95_time,
  CASE WHEN count(breached) > 0 THEN count(*) FILTER (WHERE breached) / count(breached) END AS breach_ratio
FROM j WHERE ts IS NOT NULL GROUP BY ALL
