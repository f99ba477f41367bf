"""Container metric series: counter rates, rollups, restarts, gaps, upserts.

Input rows are decoded container samples (``sources.bus.container_metrics``):
one per bus record, keyed by (machine_name, container_name) and ordered by
(timestamp, partition, offset); ``offset`` breaks ties between equal times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corescope.functions.timecols import seconds_between, utc_day
from corescope.operators.ordered import DEFAULT_BUCKET_SECONDS, equal_keys, previous_in_order, select_ranks
from corescope.sources.tables import materialize

SERIES = ["machine_name", "container_name"]
SAMPLE_ORDER = ["timestamp", "partition", "offset"]
RATE_COUNTERS = ["cpu_usage", "rx_bytes", "tx_bytes", "rx_errors", "tx_errors", "rx_dropped", "tx_dropped"]
NANOS = 1e9


def counter_delta(cur: Column, prev: Column) -> Column:
    """Increase of a cumulative counter; the current value when it fell back
    (a restart); NULL when either side is NULL."""
    return F.when(cur.isNull() | prev.isNull(), F.lit(None)).when(cur < prev, cur).otherwise(cur - prev)


def counter_deltas(
    samples: DataFrame,
    counters: Sequence[str] = RATE_COUNTERS,
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``d_<counter>`` for each counter and ``dt`` (seconds since the
    previous sample of the series); all NULL on a series' first sample."""
    with_prev = previous_in_order(
        samples, SERIES, SAMPLE_ORDER, list(counters) + ["timestamp"], bucket_seconds, prefix="_prev_"
    )
    cols = [F.col(c) for c in samples.columns]
    cols += [counter_delta(F.col(c), F.col("_prev_" + c)).alias("d_" + c) for c in counters]
    cols.append(seconds_between(F.col("timestamp"), F.col("_prev_timestamp")).alias("dt"))
    return with_prev.select(*cols)


def per_second(delta: Column, dt: Column, scale: float = 1.0) -> Column:
    """delta / dt (after dividing by ``scale``); NULL when dt is 0 or unknown."""
    return F.when((dt > 0) & delta.isNotNull(), (delta / F.lit(scale)) / dt)


RATE_COLUMNS = [
    ("cpu_cores", "cpu_usage", NANOS),
    ("rx_bytes_per_s", "rx_bytes", 1.0),
    ("tx_bytes_per_s", "tx_bytes", 1.0),
    ("rx_errors_per_s", "rx_errors", 1.0),
    ("tx_errors_per_s", "tx_errors", 1.0),
    ("rx_dropped_per_s", "rx_dropped", 1.0),
    ("tx_dropped_per_s", "tx_dropped", 1.0),
]


def counter_rates(samples: DataFrame, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per-second rates of the cumulative counters of each container series,
    surviving counter resets after restarts. CPU is reported in cores."""
    d = counter_deltas(samples, RATE_COUNTERS, bucket_seconds)
    return d.select(
        "topic", "partition", "offset", "machine_name", "container_name", "timestamp",
        *[per_second(F.col("d_" + src), F.col("dt"), scale).alias(name) for name, src, scale in RATE_COLUMNS],
    )


def daily_container_summary(samples: DataFrame, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per container and UTC day: samples, peak memory and bytes received (the
    sum of that day's rx counter increases)."""
    d = counter_deltas(samples.select(*SERIES, *SAMPLE_ORDER, "mem_usage", "rx_bytes"), ["rx_bytes"], bucket_seconds)
    return d.groupBy(*SERIES, utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("mem_usage").alias("peak_mem_usage"),
        F.coalesce(F.sum("d_rx_bytes"), F.lit(0)).cast("bigint").alias("rx_bytes"),
    )


def latest_per_sample_time(samples: DataFrame) -> DataFrame:
    """One row per (machine, container, sample time): the record that arrived
    last (bus timestamp, then partition, then offset). NULL key parts count as
    values. A plain aggregate, so even a hot key is combined map-side."""
    payload = [c for c in samples.columns if c not in ("topic", "partition", "offset", "bus_ts", "machine_name", "container_name", "timestamp")]
    latest = F.max(F.struct(F.col("bus_ts"), F.col("partition"), F.col("offset"), *[F.col(c) for c in payload]))
    return samples.groupBy(*SERIES, "timestamp").agg(latest.alias("_r")).select(
        *SERIES, "timestamp", *[F.col("_r")[c].alias(c) for c in payload]
    )


def container_restarts(table: DataFrame, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Samples whose CPU counter is lower than the previous sample's: restarts."""
    rows = table.where(F.col("cpu_usage").isNotNull()).select(*SERIES, "timestamp", "cpu_usage")
    p = previous_in_order(rows, SERIES, ["timestamp"], ["cpu_usage"], bucket_seconds)
    return p.where(F.col("cpu_usage") < F.col("prev_cpu_usage")).select(
        *SERIES, F.col("timestamp").alias("ts"), F.col("prev_cpu_usage").alias("cpu_before"),
        F.col("cpu_usage").alias("cpu_after"),
    )


def sample_gaps(table: DataFrame, factor: float = 2.0, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Holes in each series: consecutive sample times further apart than
    ``factor`` (at least 1) times the series' normal step (the lower median step)."""
    times = table.select(*SERIES, "timestamp").distinct()
    p = previous_in_order(times, SERIES, ["timestamp"], ["timestamp"], bucket_seconds)
    steps = p.where(F.col("prev_timestamp").isNotNull()).select(
        *SERIES,
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        seconds_between(F.col("timestamp"), F.col("prev_timestamp")).alias("step"),
    )
    steps = materialize(steps, "sample-steps")
    normal = select_ranks(steps, SERIES, "step", [(1, 2)]).withColumnRenamed("q0", "_normal")
    s, n = steps.alias("s"), normal.alias("n")
    return s.join(n, equal_keys("s", "n", SERIES)).where(F.col("s.step") > F.lit(factor) * F.col("n._normal")).select(
        F.col("s.machine_name").alias("machine_name"),
        F.col("s.container_name").alias("container_name"),
        "gap_start", "gap_end",
        (F.col("s.step") - F.col("n._normal")).alias("missing_seconds"),
    )


# ----------------------------------------------------------------------------
# Shapes of the raw samples
# ----------------------------------------------------------------------------

HEALTH_SIGNALS = (
    ("load_average", "x_load_average"),
    ("throttled_time", "x_throttled_time"),
    ("memory_usage", "mem_usage"),
    ("memory_failcnt", "x_mem_failcnt"),
    ("rx_errors", "x_net_rx_errors"),
    ("tx_errors", "x_net_tx_errors"),
)


def health_metrics(samples: DataFrame) -> DataFrame:
    """Long series of the six watched health signals: one row per sample and
    signal whose value is present. Values are copied, not turned into rates."""
    pairs = ", ".join(f"'{name}', `{src}`" for name, src in HEALTH_SIGNALS)
    long = samples.selectExpr(
        "topic", "partition", "offset", "machine_name", "container_name AS node", "timestamp AS ts",
        f"stack({len(HEALTH_SIGNALS)}, {pairs}) AS (metric, value)",
    )
    return long.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "machine_name", "node", "ts", "metric", F.col("value").cast("bigint").alias("value")
    )


def examples_per_minute(samples: DataFrame, sessions: DataFrame, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Training examples from live data: per machine, container and minute the
    CPU load, memory, traffic and receive errors, next to the sessions that all
    machines served in that minute and how many of them failed."""
    minute = F.floor(F.unix_micros(F.col("timestamp")) / (60 * 1_000_000)) * 60
    d = counter_deltas(samples, ["cpu_usage", "rx_bytes", "rx_errors"], bucket_seconds).withColumn("window_start", minute)

    def rated(counter: str, value):
        return F.when((F.col("dt") > 0) & F.col("d_" + counter).isNotNull(), value)

    load = d.groupBy(*SERIES, "window_start").agg(
        (F.sum(rated("cpu_usage", F.col("d_cpu_usage"))) / 1e9 / F.sum(rated("cpu_usage", F.col("dt")))).alias("cpu_cores"),
        (F.avg("mem_usage") / 1e6).alias("mem_mb"),
        (8 * F.sum(rated("rx_bytes", F.col("d_rx_bytes"))) / F.sum(rated("rx_bytes", F.col("dt"))) / 1e6).alias("rx_mbps"),
        F.coalesce(F.sum(rated("rx_errors", F.col("d_rx_errors"))), F.lit(0)).cast("long").alias("rx_errors"),
    ).where("cpu_cores is not null")
    demand = sessions.withColumn("window_start", minute).groupBy("window_start").agg(
        F.count(F.lit(1)).cast("double").alias("attempts"),
        F.count_if(~F.col("code").between(200, 399)).cast("double").alias("failures"),
    )
    joined = load.join(demand, "window_start", "left")
    return live_examples(joined, F.coalesce("attempts", F.lit(0.0)).alias("attempts"), F.coalesce("failures", F.lit(0.0)).alias("failures"))


def live_examples(minutes: DataFrame, *outcome: Column) -> DataFrame:
    """Container minutes with the columns of training examples; ``outcome`` adds what is known of the sessions."""
    return minutes.select(
        F.xxhash64(*SERIES, "window_start").alias("example_id"), "window_start",
        F.col("machine_name").alias("machine"), F.col("container_name").alias("container"),
        F.floor(F.col("window_start") % 86_400 / 3600).cast("int").alias("hour"), "cpu_cores", "mem_mb", "rx_mbps", "rx_errors",
        F.lit(None).cast("string").alias("slice"), *outcome,
    )
