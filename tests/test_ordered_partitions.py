"""Sorted series stay in as many partitions as the session states."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from corescope.operators import ordered
from corescope.sources import feed
from corescope.streaming.sinks import settings

START = datetime(2026, 11, 2, tzinfo=timezone.utc)


def test_small_partitions_are_not_merged(spark):
    rows = spark.createDataFrame([("a", START + timedelta(hours=i)) for i in range(200)], "k string, ts timestamp")
    staged = ordered._bucketed(rows, ["k"], "ts", 3600).select("k", "ts", F.spark_partition_id().alias("part"))
    assert staged.select("part").distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    before = ordered.previous_in_order(rows, ["k"], ["ts"], ["ts"]).orderBy("ts").collect()
    assert [r.prev_ts for r in before] == [None, *[r.ts for r in before[:-1]]]


def _tasks(df):
    """Tasks that would compute ``df``, by the partitions it has when run."""
    return df.select(F.spark_partition_id().alias("part")).distinct().count()


def test_neighbours_are_found_without_another_shuffle(spark):
    rows = spark.range(4000).select(
        (F.col("id") % 40).cast("string").alias("k"), F.timestamp_seconds(F.lit(1793577600) + F.col("id") * 60).alias("ts"), F.col("id").alias("v")
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):  # as for more buckets than fit a broadcast
        assert _tasks(ordered.previous_in_order(rows, ["k"], ["ts"], ["v"])) == parts
        assert _tasks(ordered.last_non_null(rows, ["k"], ["ts"], "v", "last")) == parts


def test_series_and_times_may_be_null(spark):
    h = lambda n: None if n is None else START + timedelta(hours=n)
    rows = spark.createDataFrame(
        [(a, b, h(n), v) for a, b in (("x", None), (None, "x"), (None, None)) for n, v in ((None, 1), (0, 2), (5, None), (9, 4))],
        "a string, b string, ts timestamp, v int",
    )
    before = ordered.previous_in_order(rows, ["a", "b"], ["ts"], ["v"]).groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("ts", "prev_v", "has_prev"))).alias("r"))
    assert [[(r.prev_v, r.has_prev) for r in row.r] for row in before.collect()] == 3 * [[(None, False), (1, True), (2, True), (None, True)]]
    last = ordered.last_non_null(rows, ["a", "b"], ["ts"], "v", "last").groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("ts", "last"))).alias("r"))
    assert [[r.last for r in row.r] for row in last.collect()] == 3 * [[1, 2, 2, 4]]
    at = ordered.numbered_in_order(rows, ["a", "b"], ["ts"], "at").groupBy("a", "b").agg(F.sort_array(F.collect_list("at")).alias("r"))
    assert [row.r for row in at.collect()] == 3 * [[1, 2, 3, 4]]


def test_records_are_sorted_in_the_stated_partitions(spark):
    records = spark.range(2000).select(
        F.concat(F.lit("ue-sessions-"), F.col("id") % 2).alias("topic"), (F.col("id") % 4).cast("int").alias("partition"), (F.col("id") % 1000).alias("offset"),
        F.lit(START).alias("timestamp"), F.lit(None).cast("string").alias("key"), F.lit("{}").alias("value"),
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for decoded in (feed.distinct_records(records), feed.decode_route(records, "sessions"), feed.decode_routes(records, ["sessions", "logs"])):
        assert decoded.count() == 1000 and _tasks(decoded) == parts
