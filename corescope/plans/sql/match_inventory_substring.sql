-- One row per (sample, legacy inventory entry) where the entry contains the sample's name.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM telemetry_feed WHERE contains(topic, 'container-metrics')
), s AS (
  SELECT topic, "partition", "offset", value->>'$.container_Name' AS container_name FROM r
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.container_Name') = 'VARCHAR'
), e AS (
  SELECT unnest(['webserver', 'mongodb', 'nrf', 'amf', 'ausf', 'nssf', 'pcf', 'smf', 'udm', 'udr', 'ueransim']) AS entry
)
SELECT topic, "partition", "offset", container_name, entry FROM s JOIN e ON contains(entry, container_name)
