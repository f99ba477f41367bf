-- Bus records without replays and without producer retries (same topic and value within 10 s of an earlier copy).
WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM telemetry_feed
), o AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY topic, value ORDER BY "timestamp", "partition", "offset") AS prev_ts FROM d
)
SELECT topic, "partition", "offset", "timestamp", key, value FROM o
WHERE value IS NULL OR prev_ts IS NULL OR epoch_us("timestamp") - epoch_us(prev_ts) > 10000000
