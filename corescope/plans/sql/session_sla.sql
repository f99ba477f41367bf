-- Sessions against their service level: success by response code, breach by failure or slowness.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM telemetry_feed
  WHERE contains(topic, 'ue-sessions') AND NOT contains(topic, 'container-metrics')
), s AS (
  SELECT topic, "partition", "offset",
    coalesce(make_timestamptz(CAST(round(CAST(json_extract(value, '$.timestamp') AS DOUBLE) * 1000000) AS BIGINT)), "timestamp") AS "timestamp",
    value->>'$.imsi' AS imsi, value->>'$.service' AS service,
    CAST(json_extract(value, '$.response_code') AS BIGINT) AS code,
    CAST(json_extract(value, '$.response_time') AS DOUBLE) AS time
  FROM r
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND coalesce(json_type(value, '$.response_code') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
    AND coalesce(json_type(value, '$.response_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
)
SELECT s.topic, s."partition", s."offset", s."timestamp", s.imsi, s.service, s.code, s.time, l.max_response_time,
  CASE WHEN s.code IS NULL THEN NULL ELSE s.code BETWEEN 200 AND 399 END AS success,
  CASE WHEN l.max_response_time IS NULL OR s.code IS NULL OR s.time IS NULL THEN NULL
       ELSE NOT (s.code BETWEEN 200 AND 399) OR s.time > l.max_response_time END AS breached
FROM s LEFT JOIN service_levels l ON s.service = l.service
