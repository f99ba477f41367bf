"""Service levels and quality of experience of subscriber sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corescope.functions.timecols import utc_day, utc_hour
from corescope.operators.ordered import equal_keys, last_non_null, percentiles
from corescope.sources.tables import materialize


def session_sla(sessions: DataFrame, service_levels: DataFrame) -> DataFrame:
    """Mark sessions that fail (code outside 200-399) or exceed their service's
    response-time limit (strictly). Service names match exactly."""
    slas = service_levels.select("service", "max_response_time")
    j = sessions.join(slas, on="service", how="left")
    success = F.when(F.col("code").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("code").between(200, 399))
    unknown = F.col("max_response_time").isNull() | F.col("code").isNull() | F.col("time").isNull()
    breached = F.when(unknown, F.lit(None).cast("boolean")).otherwise(
        ~F.col("code").between(200, 399) | (F.col("time") > F.col("max_response_time"))
    )
    return j.select(
        "topic", "partition", "offset", "timestamp", "imsi", "service", "code", "time",
        "max_response_time", success.alias("success"), breached.alias("breached"),
    )


def bare_imsi(imsi):
    """IMSI without one leading 'imsi-'."""
    return F.regexp_replace(imsi, "^imsi-", "")


def _ratio(num, den):
    return F.when(den > 0, num / den)


def qoe_scorecard(sla_rows: DataFrame) -> DataFrame:
    """Per subscriber, service and UTC day: sessions, success ratio, median and
    95th-percentile response time (interpolated) and breach ratio. A subscriber
    with a large share of all sessions is spread over tasks."""
    keys = ["imsi", "service", "day"]
    rows = sla_rows.where(F.col("timestamp").isNotNull()).select(
        bare_imsi(F.col("imsi")).alias("imsi"), "service", utc_day(F.col("timestamp")).alias("day"), "success", "breached", "time"
    )
    rows = materialize(rows, "scorecard-sessions")
    totals = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        _ratio(F.count_if(F.col("success")), F.count("success")).alias("success_ratio"),
        _ratio(F.count_if(F.col("breached")), F.count("breached")).alias("breach_ratio"),
    ).alias("t")
    times = percentiles(rows, keys, "time", [0.5, 0.95]).alias("p")
    return totals.join(times, equal_keys("t", "p", keys), "left").select(
        *[F.col("t." + k) for k in keys], "sessions", "success_ratio", F.col("q0").alias("median_time"), F.col("q1").alias("p95_time"), "breach_ratio"
    )


def tracking_area_quality(sla_rows: DataFrame, tunnels: DataFrame) -> DataFrame:
    """Per tracking area and hour: sessions, subscribers, failures, breaches and
    median response time. A session belongs to the area of its subscriber's
    latest tunnel record up to then; without one, to none. Sessions that name no
    subscriber can have no area and are not put in order with the others."""
    record = ["partition", "offset", "topic"]
    sessions = sla_rows.where(F.col("timestamp").isNotNull()).select(
        bare_imsi(F.col("imsi")).alias("imsi"), "timestamp", F.lit(1).alias("kind"), *record,
        F.lit(None).cast("int").alias("seen"), "success", "breached", "time",
    )
    located = tunnels.where("imsi is not null and tac is not null and timestamp is not null").select(
        bare_imsi(F.col("imsi")).alias("imsi"), "timestamp", F.lit(0).alias("kind"), *record, F.col("tac").alias("seen")
    )
    named = sessions.where("imsi is not null").unionByName(located, allowMissingColumns=True)
    placed = last_non_null(named, ["imsi"], ["timestamp", "kind", *record], "seen", "tac").where("kind = 1")
    nameless = sessions.where("imsi is null").withColumn("tac", F.lit(None).cast("int"))
    rows = placed.unionByName(nameless).select("tac", utc_hour(F.col("timestamp")).alias("hour"), "imsi", "success", "breached", "time")
    rows = materialize(rows, "located-sessions")
    totals = rows.groupBy("tac", "hour").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("imsi").alias("subscribers"),
        F.count_if(F.col("success") == F.lit(False)).alias("failed"), F.count_if("breached").alias("breached"),
    ).alias("t")
    times = percentiles(rows, ["tac", "hour"], "time", [0.5]).alias("p")
    return totals.join(times, equal_keys("t", "p", ["tac", "hour"]), "left").select("t.*", F.col("q0").alias("median_time"))


def approx_distinct_subscribers(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sessions and an estimate (HyperLogLog++) of distinct subscribers per UTC
    hour and service; mergeable sketches keep the cost flat at any scale."""
    rows = sessions.where(F.col("timestamp").isNotNull() & F.col("imsi").isNotNull())
    return rows.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "service").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct(bare_imsi(F.col("imsi")), rsd).alias("subscribers_est"),
    )


def approx_latency_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile response time per service
    and UTC hour, from mergeable quantile summaries (rank error 1/accuracy)."""
    rows = sessions.where(F.col("timestamp").isNotNull() & F.col("time").isNotNull())
    q = F.percentile_approx("time", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("service", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q")
    ).select(
        "service", "hour", "sessions",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
    )
