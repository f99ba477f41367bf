"""IP flows: service targets, attribution to subscribers by address lease,
delivered rate against plan, top talkers, slice usage and lease conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corescope.functions.timecols import MICROS_PER_SECOND, floor_micros, utc_day, utc_hour
from corescope.operators.ordered import equal_keys, percentiles
from corescope.sources.tables import materialize


def flow_sla_alarms(flows: DataFrame, app_ports: DataFrame) -> DataFrame:
    """Flows whose throughput is below their application's target (strictly).
    Flows of unknown applications never alarm."""
    targets = app_ports.groupBy("application").agg(F.max("min_throughput_bps").alias("min_throughput_bps"))
    j = flows.where(F.col("application") != "unknown").join(targets, on="application", how="inner")
    return j.where(
        F.col("min_throughput_bps").isNotNull() & (F.col("throughput_bps") < F.col("min_throughput_bps"))
    ).select(
        "topic", "partition", "offset", "first_seen", "client_ip", "server_ip", "application",
        "throughput_bps", "min_throughput_bps",
    )


def attribute_flows(flows: DataFrame, leases: DataFrame) -> DataFrame:
    """Pair each flow with every lease that held its client address when the
    flow started: ip equal and first_seen in [valid_from, valid_to), open end
    when valid_to is NULL. Flows meet the ended leases of their own day, and the
    open ones of their address; adaptive execution splits addresses that carry
    a large share of flows."""
    l = leases.select(
        F.col("ip").alias("_ip"), "imsi", "sst", "sd", "dnn", "valid_from", "valid_to", "lease_id"
    )
    cond = (
        (F.col("client_ip") == F.col("_ip"))
        & (F.col("first_seen") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("first_seen") < F.col("valid_to")))
    )
    day, first, last = (utc_day(F.col(c)) for c in ("first_seen", "valid_from", "valid_to"))
    ended = l.where("valid_to > valid_from").withColumn("_day", F.explode(F.sequence(first, last)))
    return flows.join(ended, cond & (day == F.col("_day"))).drop("_ip", "_day").unionByName(
        flows.join(l.where("valid_to is null"), cond).drop("_ip")
    )


def delivered_vs_plan(attributed: DataFrame, plans: DataFrame) -> DataFrame:
    """Peak delivered throughput per direction of each (subscriber, slice, data
    network), next to the plan's rates; the plan is a ceiling, so no alarm."""
    keys = ["imsi", "sst", "sd", "dnn"]
    peaks = attributed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flows"),
        F.max(F.when(F.col("downlink"), F.col("throughput_bps"))).alias("peak_down_bps"),
        F.max(F.when(~F.col("downlink"), F.col("throughput_bps"))).alias("peak_up_bps"),
    )
    p = plans.groupBy(*keys).agg(
        F.max("downlink_bps").alias("plan_down_bps"), F.max("uplink_bps").alias("plan_up_bps")
    )
    a, b = peaks.alias("a"), p.alias("b")
    on = (
        (F.col("a.imsi") == F.col("b.imsi"))
        & (F.col("a.sst") == F.col("b.sst"))
        & F.col("a.sd").eqNullSafe(F.col("b.sd"))
        & (F.col("a.dnn") == F.col("b.dnn"))
    )
    j = a.join(b, on, "left")

    def ratio(peak, plan):
        return F.when(peak.isNotNull() & plan.isNotNull() & (plan != 0), peak / plan)

    return j.select(
        *[F.col("a." + k).alias(k) for k in keys], "flows", "peak_down_bps", "peak_up_bps",
        "plan_down_bps", "plan_up_bps",
        ratio(F.col("peak_down_bps"), F.col("plan_down_bps")).alias("down_ratio"),
        ratio(F.col("peak_up_bps"), F.col("plan_up_bps")).alias("up_ratio"),
    )


def top_talkers(attributed: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` subscribers moving the most bytes per UTC day (ties by IMSI).

    Ranked in two rounds: first within ``spread`` hash slices of each day, then
    among the at most ``spread * k`` survivors, so no task ranks all of a
    day's subscribers."""
    per_sub = attributed.groupBy(utc_day(F.col("first_seen")).alias("day"), "imsi").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("flows")
    )
    order = [F.col("bytes").desc_nulls_last(), F.col("imsi").asc_nulls_last()]
    sliced = per_sub.withColumn("_slice", F.pmod(F.xxhash64("imsi"), F.lit(spread)))
    w1 = Window.partitionBy("day", "_slice").orderBy(*order)
    survivors = sliced.where(F.lit(True)).withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("day").orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "imsi", F.col("bytes").cast("bigint").alias("bytes"), "flows")


def slice_usage(attributed: DataFrame) -> DataFrame:
    """Flows, bytes and distinct subscribers per slice, data network and UTC hour."""
    return attributed.groupBy("sst", "sd", "dnn", utc_hour(F.col("first_seen")).alias("hour")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count_distinct("imsi").alias("subscribers"),
    )


def lease_conflicts(leases: DataFrame, bucket_seconds: float = 86_400) -> DataFrame:
    """Pairs of leases that held the same address at the same time.

    With leases of one address ordered by (valid_from, lease_id), a pair
    overlaps when the later one starts before the earlier one ends. The
    earlier lease is spread over the time buckets it covers (up to the last
    start seen on its address) and meets later leases only in the bucket where
    they start, so an address reused all day never compares every pair."""
    width = int(bucket_seconds * MICROS_PER_SECOND)
    valid = leases.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))).select(
        "lease_id", "imsi", "ip", "valid_from", "valid_to"
    )
    horizon = valid.groupBy("ip").agg(F.max("valid_from").alias("_h"))
    a = valid.join(horizon, "ip")
    last_start = F.least(F.coalesce(F.col("valid_to"), F.col("_h")), F.col("_h"))
    first_b = floor_micros(F.col("valid_from"), bucket_seconds)
    last_b = floor_micros(last_start, bucket_seconds)
    spread = a.select(
        F.col("ip").alias("a_ip"), F.col("lease_id").alias("a_id"), F.col("imsi").alias("a_imsi"),
        F.col("valid_from").alias("a_from"), F.col("valid_to").alias("a_to"),
        F.explode(F.sequence(first_b, F.greatest(first_b, last_b), F.lit(width).cast("bigint"))).alias("_b"),
    )
    b = valid.select(
        F.col("ip").alias("b_ip"), F.col("lease_id").alias("b_id"), F.col("imsi").alias("b_imsi"),
        F.col("valid_from").alias("b_from"), F.col("valid_to").alias("b_to"),
        floor_micros(F.col("valid_from"), bucket_seconds).alias("_b"),
    )
    after = (F.col("b_from") > F.col("a_from")) | ((F.col("b_from") == F.col("a_from")) & (F.col("b_id") > F.col("a_id")))
    overlaps = F.col("a_to").isNull() | (F.col("b_from") < F.col("a_to"))
    j = spread.join(b, (F.col("a_ip") == F.col("b_ip")) & (spread["_b"] == b["_b"]) & after & overlaps, "inner")
    a_first = F.col("a_id") < F.col("b_id")
    return j.select(
        F.col("a_ip").alias("ip"),
        F.least("a_id", "b_id").alias("lease_id_a"),
        F.greatest("a_id", "b_id").alias("lease_id_b"),
        F.when(a_first, F.col("a_imsi")).otherwise(F.col("b_imsi")).alias("imsi_a"),
        F.when(a_first, F.col("b_imsi")).otherwise(F.col("a_imsi")).alias("imsi_b"),
        F.col("b_from").alias("overlap_start"),
        F.least("a_to", "b_to").alias("overlap_end"),
    )


def daily_summary(flows: DataFrame) -> DataFrame:
    """Per application and UTC day: flows, bytes, and the 5th, 50th and 95th
    percentile of throughput."""
    rows = flows.select("application", utc_day(F.col("first_seen")).alias("day"), "bytes", "throughput_bps")
    rows = materialize(rows, "daily-flows")
    totals = rows.groupBy("application", "day").agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes")).alias("t")
    spread = percentiles(rows, ["application", "day"], "throughput_bps", [0.05, 0.5, 0.95]).alias("p")
    return totals.join(spread, equal_keys("t", "p", ["application", "day"]), "left").select(
        "t.*", F.col("q0").alias("p5_bps"), F.col("q1").alias("p50_bps"), F.col("q2").alias("p95_bps")
    )
