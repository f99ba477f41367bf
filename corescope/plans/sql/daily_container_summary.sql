-- Per monitored container and UTC day: samples, peak memory and the sum of eth0 rx counter increases.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM telemetry_feed WHERE contains(topic, 'container-metrics')
), o AS (
  SELECT * FROM r WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), s AS (
  SELECT "partition", "offset",
    value->>'$.machine_name' AS machine_name,
    value->>'$.container_Name' AS container_name,
    value->>'$.timestamp' AS ts_text,
    coalesce(json_type(value, '$.container_stats.memory') = 'OBJECT', false) AS has_memory,
    TRY_CAST(json_extract(value, '$.container_stats.memory.usage') AS BIGINT) AS mem_usage,
    from_json(json_extract(value, '$.container_stats.network.interfaces'), '[{"name": "VARCHAR", "rx_bytes": "BIGINT"}]') AS ifs
  FROM o
), v AS (
  SELECT *,
    strptime(substr(ts_text, 1, 19), '%Y-%m-%dT%H:%M:%S')
      + to_microseconds(CAST(rpad(substr(coalesce(regexp_extract(ts_text, '\.([0-9]+)', 1), ''), 1, 6), 6, '0') AS BIGINT)) AS ts,
    list_filter(ifs, lambda x: x.name = 'eth0') AS eth
  FROM s
  WHERE regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$') AND has_memory
    AND container_name IN ('upf', 'webserver', 'mongodb', 'nrf', 'amf', 'ausf', 'nssf', 'pcf', 'smf', 'udm', 'udr', 'ueransim')
), w AS (
  SELECT machine_name, container_name, ts, mem_usage, eth[1].rx_bytes AS rx,
    lag(eth[1].rx_bytes) OVER (PARTITION BY machine_name, container_name ORDER BY ts, "partition", "offset") AS prev_rx,
    row_number() OVER (PARTITION BY machine_name, container_name ORDER BY ts, "partition", "offset") AS rn
  FROM v WHERE len(eth) > 0
)
SELECT machine_name, container_name, CAST(ts AS DATE) AS day, count(*) AS samples, max(mem_usage) AS peak_mem_usage,
  CAST(coalesce(sum(CASE WHEN rn = 1 OR rx IS NULL OR prev_rx IS NULL THEN NULL WHEN rx < prev_rx THEN rx ELSE rx - prev_rx END), 0) AS BIGINT) AS rx_bytes
FROM w GROUP BY ALL
