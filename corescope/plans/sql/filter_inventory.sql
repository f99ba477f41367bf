-- Container-metric samples whose container name exactly equals a monitored name.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM telemetry_feed WHERE contains(topic, 'container-metrics')
)
SELECT topic, "partition", "offset", value->>'$.machine_name' AS machine_name, value->>'$.container_Name' AS container_name
FROM r
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND value->>'$.container_Name' IN ('upf', 'webserver', 'mongodb', 'nrf', 'amf', 'ausf', 'nssf', 'pcf', 'smf', 'udm', 'udr', 'ueransim')
