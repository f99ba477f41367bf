"""Threshold alarms, damping and unsupervised anomaly scores on container samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corescope.functions.timecols import seconds_between
from corescope.operators.ordered import DEFAULT_BUCKET_SECONDS, last_non_null, numbered_in_order, previous_in_order
from corescope.operators.timeseries import NANOS, SAMPLE_ORDER, SERIES, counter_deltas, per_second

ALARM_COUNTERS = ["cpu_usage", "rx_errors", "tx_errors", "rx_dropped", "x_throttled_time", "x_mem_failcnt"]


def watched_metrics() -> dict:
    """Watched metrics and how each is computed from a sample and its deltas."""
    return {
        "load_average": F.col("x_load_average").cast("double"),
        "memory_usage": F.col("mem_usage").cast("double"),
        "cpu_cores": per_second(F.col("d_cpu_usage"), F.col("dt"), NANOS),
        "rx_errors_per_s": per_second(F.col("d_rx_errors"), F.col("dt")),
        "tx_errors_per_s": per_second(F.col("d_tx_errors"), F.col("dt")),
        "rx_dropped_per_s": per_second(F.col("d_rx_dropped"), F.col("dt")),
        "throttled_seconds_per_s": per_second(F.col("d_x_throttled_time"), F.col("dt"), NANOS),
        "memory_failures_per_s": per_second(F.col("d_x_mem_failcnt"), F.col("dt")),
    }


def watched_values(samples: DataFrame, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Long table (sample, metric, value) of every watched metric: gauges from
    the payload and per-second rates of the counters."""
    d = counter_deltas(samples, ALARM_COUNTERS, bucket_seconds)
    metrics = watched_metrics()
    base = d.select(
        "topic", "partition", "offset", *SERIES, "timestamp",
        *[expr.alias("_m_" + name) for name, expr in metrics.items()],
    )
    pairs = ", ".join(f"'{name}', `_m_{name}`" for name in metrics)
    return base.selectExpr(
        "topic", "partition", "offset", "machine_name", "container_name", "timestamp",
        f"stack({len(metrics)}, {pairs}) AS (metric, value)",
    )


def threshold_breaches(samples: DataFrame, rules: DataFrame, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per (sample, alarm rule): the metric's value, the limit and
    whether it is exceeded (strictly; NULL when either side is NULL).

    The rules join on the metric name, after the sample is unpivoted, so no
    sample is paired with every rule."""
    values = watched_values(samples, bucket_seconds)
    r = rules.select("metric", "max_value", "severity")
    joined = values.join(r, on="metric", how="inner")
    return joined.select(
        "topic", "partition", "offset", "machine_name", "container_name", "timestamp", "metric",
        "value", "max_value", "severity",
        F.when(F.col("value").isNull() | F.col("max_value").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("value") > F.col("max_value")).alias("breached"),
    )


def damped_alarms(breaches: DataFrame, hold_seconds: float = 60.0, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Raise and clear alarms per (machine, container, metric), ignoring flaps.

    A run is a maximal stretch of equal breach flags. The alarm state starts
    clear and flips at the first row of a run that has lasted ``hold`` since
    the run began, when the run's flag differs from the state. The state
    before a run is the flag of the last run that lasted ``hold``, so
    transitions are the qualifying runs whose flag differs from the previous
    qualifying run's (or from clear)."""
    keys = ["machine_name", "container_name", "metric"]
    rows = breaches.where(F.col("breached").isNotNull()).select(*keys, *SAMPLE_ORDER, "value", "breached")
    p = previous_in_order(rows, keys, SAMPLE_ORDER, ["breached"], bucket_seconds)
    starts = p.withColumn(
        "_start",
        F.when(
            F.col("prev_breached").isNull() | (F.col("prev_breached") != F.col("breached")),
            F.struct(*[F.col(c).alias(c) for c in SAMPLE_ORDER]),
        ),
    ).drop("prev_breached", "has_prev")
    r = last_non_null(starts, keys, SAMPLE_ORDER, "_start", "_run", bucket_seconds)
    lasted = seconds_between(F.col("timestamp"), F.col("_run")["timestamp"]) >= hold_seconds
    runs = r.groupBy(*keys, "_run").agg(
        F.max("breached").alias("breached"),
        F.min(F.when(lasted, F.struct(*[F.col(c) for c in SAMPLE_ORDER], F.col("value")))).alias("_flip"),
    )
    qualifying = runs.where(F.col("_flip").isNotNull()).select(
        *keys,
        F.col("_run")["timestamp"].alias("run_ts"),
        F.col("_run")["partition"].alias("run_partition"),
        F.col("_run")["offset"].alias("run_offset"),
        "breached", "_flip",
    )
    pq = previous_in_order(qualifying, keys, ["run_ts", "run_partition", "run_offset"], ["breached"], bucket_seconds)
    changes = pq.where(F.col("breached") != F.coalesce(F.col("prev_breached"), F.lit(False)))
    return changes.select(
        *keys,
        F.col("_flip")["timestamp"].alias("ts"),
        F.when(F.col("breached"), F.lit("raise")).otherwise(F.lit("clear")).alias("transition"),
        F.col("_flip")["value"].alias("value"),
    )


def anomaly_scores(rates: DataFrame, lookback: int = 60, z: float = 3.0, block: int = 10_000) -> DataFrame:
    """Score each CPU sample against the mean and population deviation of the
    previous ``lookback`` samples of its own series (the current one
    excluded); flag it when the absolute score exceeds ``z``. Long series are
    scored in blocks that begin with the last samples of the block before."""
    rows = numbered_in_order(rates.where(F.col("cpu_cores").isNotNull()), SERIES, SAMPLE_ORDER, "_at")
    own = F.floor((F.col("_at") - 1) / block)
    leads = F.floor((F.col("_at") - 1 + lookback) / block)  # the last block that looks back on the row
    rows = rows.withColumn("_own", own).withColumn("_block", F.explode(F.sequence(own, leads)))
    w = Window.partitionBy(*SERIES, "_block").orderBy("_at").rowsBetween(-lookback, -1)
    scored = rows.select(
        "topic", "partition", "offset", *SERIES, "timestamp", "_own", "_block",
        F.col("cpu_cores").alias("value"),
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("cpu_cores").over(w).alias("_mean"),
        F.stddev_pop("cpu_cores").over(w).alias("_sd"),
    ).where("_own = _block")
    score = F.when((F.col("_n") >= lookback) & (F.col("_sd") > 0), (F.col("value") - F.col("_mean")) / F.col("_sd"))
    return scored.select(
        "topic", "partition", "offset", *SERIES, "timestamp", "value",
        score.alias("score"),
        F.coalesce(F.abs(score) > z, F.lit(False)).alias("flagged"),
    )
