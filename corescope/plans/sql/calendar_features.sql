-- Month, hour, weekday (1 = Sunday) and epoch seconds of each example's window start, in UTC.
SELECT example_id,
  CAST(month(make_timestamp(window_start * 1000000)) AS INTEGER) AS month,
  CAST(hour(make_timestamp(window_start * 1000000)) AS INTEGER) AS hour,
  CAST(dayofweek(make_timestamp(window_start * 1000000)) + 1 AS INTEGER) AS weekday,
  window_start AS epoch_seconds
FROM kpi_examples
