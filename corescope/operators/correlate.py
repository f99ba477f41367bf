"""Pairing container samples with host syslog messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corescope.functions.timecols import floor_time


def correlate_metrics_syslog(samples: DataFrame, syslog: DataFrame, window_seconds: float = 10) -> DataFrame:
    """Every (sample, message) pair from the same machine (machine_name = host)
    in the same epoch-aligned window. An equi-join on (machine, window)."""
    m = samples.where(F.col("timestamp").isNotNull()).select(
        F.col("topic").alias("sample_topic"), F.col("partition").alias("sample_partition"),
        F.col("offset").alias("sample_offset"), "machine_name", "container_name",
        F.col("cpu_usage"), F.col("mem_usage").alias("memory_usage"),
        floor_time(F.col("timestamp"), window_seconds).alias("window_start"),
    )
    s = syslog.where(F.col("timestamp").isNotNull() & F.col("host").isNotNull()).select(
        F.col("topic").alias("syslog_topic"), F.col("partition").alias("syslog_partition"),
        F.col("offset").alias("syslog_offset"), F.col("host").alias("machine_name"),
        F.col("message").alias("syslog_message"),
        floor_time(F.col("timestamp"), window_seconds).alias("window_start"),
    )
    j = m.join(s, on=["machine_name", "window_start"], how="inner")
    return j.select(
        "sample_topic", "sample_partition", "sample_offset", "syslog_topic", "syslog_partition", "syslog_offset",
        "window_start", "machine_name", "container_name", "cpu_usage", "memory_usage", "syslog_message",
    )
