"""Load next to demand, and the demand at which a container saturates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corescope.functions.timecols import floor_time
from corescope.operators.timeseries import NANOS, SERIES, counter_deltas


def load_vs_demand(samples: DataFrame, sla_rows: DataFrame, window_seconds: float = 300) -> DataFrame:
    """Per container and epoch-aligned window: CPU load in cores (summed CPU
    increase over summed elapsed time) next to all sessions in the window and
    the failed ones."""
    d = counter_deltas(samples.select(*SERIES, "timestamp", "partition", "offset", "cpu_usage"), ["cpu_usage"])
    load_rows = d.where(F.col("d_cpu_usage").isNotNull() & (F.col("dt") > 0))
    load = load_rows.groupBy(*SERIES, floor_time(F.col("timestamp"), window_seconds).alias("window_start")).agg(
        (F.sum(F.col("d_cpu_usage") / NANOS) / F.sum("dt")).alias("load_cores")
    )
    demand = (
        sla_rows.where(F.col("timestamp").isNotNull())
        .groupBy(floor_time(F.col("timestamp"), window_seconds).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("success") == F.lit(False)).alias("failed_sessions"),
        )
    )
    j = load.join(demand, on="window_start", how="left")
    return j.select(
        *SERIES, "window_start", "load_cores",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.col("failed_sessions"), F.lit(0)).cast("bigint").alias("failed_sessions"),
    )


def capacity_headroom(load: DataFrame, containers: DataFrame) -> DataFrame:
    """Least-squares line of load on sessions per container, and the session
    demand at which it reaches the container's CPU limit (when the slope is
    positive and the limit known)."""
    varies = F.var_pop("sessions") > 0
    fit = load.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("windows"),
        F.when(varies, F.regr_slope("load_cores", "sessions")).alias("slope"),
        F.when(varies, F.regr_intercept("load_cores", "sessions")).alias("intercept"),
        F.when(varies, F.regr_r2("load_cores", "sessions")).alias("r2"),
        F.max("load_cores").alias("peak_load_cores"),
    )
    limits = containers.select(F.col("name").alias("container_name"), "cpu_limit_cores")
    j = fit.join(limits, on="container_name", how="left")
    sat = F.when(
        (F.col("slope") > 0) & F.col("cpu_limit_cores").isNotNull(),
        (F.col("cpu_limit_cores") - F.col("intercept")) / F.col("slope"),
    )
    return j.select(
        *SERIES, "windows", "slope", "intercept", "r2", "peak_load_cores", "cpu_limit_cores",
        sat.alias("saturation_sessions"),
    )
