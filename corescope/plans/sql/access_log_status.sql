-- HTTP requests per network function, UTC hour and status code, with the 5xx share of the function's hour.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM telemetry_feed
  WHERE contains(topic, 'nf-logs') AND NOT contains(topic, 'container-metrics') AND NOT contains(topic, 'ue-sessions')
), l AS (
  SELECT regexp_replace(value->>'$.log', '(\x1b|\\u001b)\[[0-9]+m', '', 'g') AS t FROM r
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.log') = 'VARCHAR'
), p AS (
  SELECT TRY_CAST(regexp_extract(t, '^(\S+) ', 1) AS TIMESTAMPTZ) AS log_time,
         regexp_extract(t, '^\S+ \[[^\]]*\]\[([^\]]*)\]', 1) AS nf,
         substr(t, length(regexp_extract(t, '^\S+ \[[^\]]*\]\[[^\]]*\]\[[^\]]*\] ', 0)) + 1) AS message
  FROM l WHERE regexp_matches(t, '^\S+ \[[^\]]*\]\[[^\]]*\]\[[^\]]*\] ')
), a AS (
  SELECT nf, date_trunc('hour', log_time) AS hour,
         CAST(trim(regexp_extract(message, '^\|([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)\|\s*$', 1)) AS INTEGER) AS status
  FROM p
  WHERE log_time IS NOT NULL AND regexp_matches(message, '^\|([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)\|\s*$')
    AND regexp_matches(trim(regexp_extract(message, '^\|([^|]*)\|', 1)), '^[0-9]+$')
), c AS (
  SELECT nf, hour, status, count(*) AS requests FROM a GROUP BY ALL
)
SELECT nf, hour, status, requests,
       sum(CASE WHEN status >= 500 THEN requests ELSE 0 END) OVER (PARTITION BY nf, hour) / sum(requests) OVER (PARTITION BY nf, hour) AS error_share
FROM c
