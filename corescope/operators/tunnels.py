"""GTPv2 tunnel signalling outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# GTPv2 causes 16-63 accept a request; 64 and above reject it.
FIRST_REJECT_CAUSE = 64


def gtp_failure_rates(records: DataFrame) -> DataFrame:
    """Per message type and tracking area: requests, answered, rejected, the
    failure ratio and the most common rejection cause (ties to the smaller)."""
    keys = ["req_msg_type", "tac"]
    rejected = F.col("cause") >= FIRST_REJECT_CAUSE
    per_cause = records.groupBy(*keys, "cause").agg(F.count(F.lit(1)).alias("_n"))
    summary = per_cause.groupBy(*keys).agg(
        F.sum("_n").alias("requests"),
        F.sum(F.when(F.col("cause").isNotNull(), F.col("_n")).otherwise(0)).alias("answered"),
        F.sum(F.when(rejected, F.col("_n")).otherwise(0)).alias("rejected"),
        F.min(F.when(rejected, F.struct((-F.col("_n")).alias("neg"), F.col("cause").alias("cause"))))["cause"].alias("top_cause"),
    )
    return summary.select(
        *keys,
        F.col("requests").cast("bigint").alias("requests"),
        F.col("answered").cast("bigint").alias("answered"),
        F.col("rejected").cast("bigint").alias("rejected"),
        F.when(F.col("answered") > 0, F.col("rejected") / F.col("answered")).alias("failure_ratio"),
        F.col("top_cause").cast("int").alias("top_cause"),
    )
