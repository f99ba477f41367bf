-- Tunnel signalling failure rates per message type and tracking area.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM telemetry_feed
  WHERE contains(topic, 'gtp-records') AND NOT contains(topic, 'container-metrics') AND NOT contains(topic, 'ue-sessions')
    AND NOT contains(topic, 'nf-logs') AND NOT contains(topic, 'syslog-messages') AND NOT contains(topic, 'ip-flows')
), g AS (
  SELECT TRY_CAST(json_extract(value, '$.GTPV2_REQ_MSG_TYPE') AS INTEGER) AS req_msg_type,
         TRY_CAST(json_extract(value, '$.GTPV2_ULI_CELL_TAC') AS INTEGER) AS tac,
         TRY_CAST(json_extract(value, '$.GTPV2_RESPONSE_CAUSE') AS INTEGER) AS cause
  FROM r WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), c AS (
  SELECT req_msg_type, tac, cause, count(*) AS n FROM g GROUP BY ALL
)
SELECT req_msg_type, tac, CAST(sum(n) AS BIGINT) AS requests,
       CAST(sum(n) FILTER (WHERE cause IS NOT NULL) AS BIGINT) AS answered,
       CAST(coalesce(sum(n) FILTER (WHERE cause >= 64), 0) AS BIGINT) AS rejected,
       CASE WHEN coalesce(sum(n) FILTER (WHERE cause IS NOT NULL), 0) > 0
            THEN coalesce(sum(n) FILTER (WHERE cause >= 64), 0) / sum(n) FILTER (WHERE cause IS NOT NULL) END AS failure_ratio,
       arg_min(cause, (-n, cause)) FILTER (WHERE cause >= 64) AS top_cause
FROM c GROUP BY req_msg_type, tac
