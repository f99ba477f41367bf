-- Distinct bus records tagged with the first route whose text the topic contains.
SELECT DISTINCT topic, "partition", "offset",
  CASE WHEN contains(topic, 'container-metrics') THEN 'metrics'
       WHEN contains(topic, 'ue-sessions') THEN 'sessions'
       WHEN contains(topic, 'nf-logs') THEN 'logs'
       WHEN contains(topic, 'syslog-messages') THEN 'syslog'
       WHEN contains(topic, 'ip-flows') THEN 'flows'
       WHEN contains(topic, 'gtp-records') THEN 'gtp' END AS route
FROM telemetry_feed
WHERE contains(topic, 'container-metrics') OR contains(topic, 'ue-sessions') OR contains(topic, 'nf-logs')
   OR contains(topic, 'syslog-messages') OR contains(topic, 'ip-flows') OR contains(topic, 'gtp-records')
