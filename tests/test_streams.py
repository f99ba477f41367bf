"""Streaming jobs equal their batch counterparts, and restarts add nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from corescope.plans import streams, telemetry
from corescope.sources import feed as fd
from corescope.sources.tables import table_path
from corescope.streaming import ingest
from tests.helpers import close, spark_rows


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def same(a, b, cols):
    assert close(spark_rows(a, cols), spark_rows(b, cols))


def test_restart_adds_no_rows(spark, base):
    work = tempfile.mkdtemp(prefix="restart-")
    args = (spark, table_path(base, "telemetry_feed"), "sessions", work + "/t", work + "/q", work + "/c")
    ingest.run_route_ingest(*args)
    first = spark.read.parquet(work + "/t").count()
    ingest.run_route_ingest(*args)
    assert spark.read.parquet(work + "/t").count() == first


def test_stream_alarms_equal_batch(spark, base):
    cols = ["machine_name", "container_name", "metric", "ts", "transition", "value"]
    same(streams.stream_alarms(spark, base), telemetry.damped_alarms(spark, base), cols)


def test_stream_anomaly_scores_equal_batch(spark, base):
    cols = ["topic", "partition", "offset", "value", "score", "flagged"]
    same(streams.stream_anomaly_scores(spark, base), telemetry.anomaly_scores(spark, base), cols)


def test_stream_incidents_equal_batch(spark, base):
    cols = ["incident_id", "node", "signature", "first_ts", "last_ts", "n", "severity"]
    batch = telemetry.group_faults(spark, base).where(F.col("kind") == "application")
    same(streams.stream_incidents(spark, base), batch, cols)


def test_stream_correlation_equals_batch(spark, base):
    cols = ["sample_offset", "syslog_offset", "window_start", "machine_name", "container_name", "syslog_message"]
    same(streams.stream_correlation(spark, base), telemetry.correlate_metrics_syslog(spark, base), cols)


def test_stream_dedup_keeps_each_record_once(spark, base):
    out = streams.stream_dedup_feed(spark, base)
    assert out.count() == out.select(*fd.RECORD_KEY).distinct().count()
    assert out.count() == fd.read_feed(spark, table_path(base, "telemetry_feed")).select(*fd.RECORD_KEY).distinct().count()


def test_metrics_merge_is_idempotent_and_day_rerun_replaces_one_day(spark, base):
    from corescope.sources import bus

    work = tempfile.mkdtemp(prefix="merge-")
    rows = bus.container_metrics(fd.read_feed(spark, table_path(base, "telemetry_feed")), extra=True)
    telemetry.merge_metrics_table(spark, rows, work + "/m")
    first = spark.read.parquet(work + "/m").count()
    telemetry.merge_metrics_table(spark, rows, work + "/m")
    assert spark.read.parquet(work + "/m").count() == first == telemetry.metrics_table(spark, base).count()
    table = work + "/s"
    ingest.run_route_ingest(spark, table_path(base, "telemetry_feed"), "metrics", table, work + "/q", work + "/c")
    before = spark.read.parquet(table).count()
    telemetry.rerun_metrics_day(spark, base, table, "2026-11-02")
    telemetry.rerun_metrics_day(spark, base, table, "2026-11-02")
    assert spark.read.parquet(table).count() == before
