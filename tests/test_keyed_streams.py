"""Keyed event-time jobs over several batches of out-of-order rows and a restart."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from corescope.operators import alarms, timeseries
from corescope.streaming import stateful
from corescope.streaming.sinks import STATE_STORE, run_to_end, settings
from tests.helpers import close, spark_rows

START = datetime(2026, 11, 2, tzinfo=timezone.utc)
SAMPLES = (
    "topic string, partition int, offset long, machine_name string, container_name string, timestamp timestamp, cpu_usage long, "
    "mem_usage long, rx_bytes long, rx_errors long, rx_dropped long, tx_bytes long, tx_errors long, tx_dropped long, "
    "x_load_average long, x_throttled_time long, x_mem_failcnt long"
)


@pytest.fixture(scope="module")
def samples(spark, tmp_path_factory):
    """An hour of samples that arrive up to five minutes late, in six files."""
    rng, rows = random.Random(7), []
    for c in ("amf", "smf"):
        cpu = 0
        for i in range(700):
            cpu += rng.randrange(10**9, 3 * 10**9) if i % 97 else -cpu
            busy = 9000 if (i // 40) % 3 == 1 or i % 17 == 0 else 10
            rows.append(("t", 0, len(rows), "m", c, START + timedelta(seconds=5 * i), cpu, 5, i, i, i, i, i, i, busy, i, i))
    rows.sort(key=lambda r: r[5] + timedelta(seconds=rng.randrange(300)))
    path = str(tmp_path_factory.mktemp("samples"))
    for i in range(0, len(rows), 240):
        spark.createDataFrame(rows[i : i + 240], SAMPLES).coalesce(1).write.mode("append").parquet(path)
    return path


def stream(spark, path):
    batch = spark.read.parquet(path)
    return spark.readStream.schema(batch.schema).option("maxFilesPerTrigger", 1).parquet(path), batch


def same(a, b, cols):
    assert close(spark_rows(a, cols), spark_rows(b, cols))


def state_rows(spark, work, *variables):
    with settings(spark, STATE_STORE):
        reader = spark.read.format("statestore")
        return sum(reader.option("stateVarName", v).load(f"{work}/checkpoint").count() for v in variables) if variables else reader.load(f"{work}/checkpoint").count()


def test_alarms_equal_batch_and_leave_no_state(spark, samples, tmp_path):
    live, batch = stream(spark, samples)
    proc = type("Rules", (stateful.AlarmProcessor,), {"rules": {"load_average": 5000.0}, "hold_us": 60_000_000})

    def job(rows):
        return stateful.keyed_ordered(
            rows, ["machine_name", "container_name"], "timestamp", ["partition", "offset"],
            ["x_load_average", "mem_usage", "cpu_usage", "rx_errors", "tx_errors", "rx_dropped", "x_throttled_time", "x_mem_failcnt"],
            proc, "metric string, ts_us bigint, transition string, value double",
        )

    got = run_to_end(spark, live, "timestamp", "10 minutes", job, str(tmp_path))
    rules = spark.createDataFrame([("load_average", 5000.0, "major")], "metric string, max_value double, severity string")
    want = alarms.damped_alarms(alarms.threshold_breaches(batch, rules), 60)
    assert want.count() > 10
    same(got.withColumn("ts", F.timestamp_micros("ts_us")), want, ["container_name", "metric", "ts", "transition", "value"])
    assert state_rows(spark, tmp_path, "waiting", "progress") == 0
    assert spark.read.parquet(f"{tmp_path}/table").select("batch_id").distinct().count() > 3


def test_anomaly_scores_equal_batch(spark, samples, tmp_path):
    live, batch = stream(spark, samples)

    def job(rows):
        return stateful.keyed_ordered(
            rows, ["machine_name", "container_name"], "timestamp", ["partition", "offset"], ["topic", "cpu_usage"], stateful.AnomalyProcessor,
            "topic string, partition int, offset bigint, ts_us bigint, value double, score double, flagged boolean",
        )

    got = run_to_end(spark, live, "timestamp", "10 minutes", job, str(tmp_path))
    same(got, alarms.anomaly_scores(timeseries.counter_rates(batch)), ["offset", "value", "score", "flagged"])


def test_quiet_container_keeps_its_alarm(spark, tmp_path):
    """An alarm, 34 silent hours while another container goes on, then a healthy sample."""
    rows = [("t", 0, i, "m", "amf", START + timedelta(seconds=s), i * 10**10, 5, i, i, i, i, i, i, load, i, i)
            for i, (s, load) in enumerate([(0, 10), (60, 9000), (130, 9000), (34 * 3600, 10), (34 * 3600 + 90, 10)])]
    rows += [("t", 1, i, "m", "smf", START + timedelta(hours=i), i, 5, i, i, i, i, i, i, 10, i, i) for i in range(34)]
    rows.sort(key=lambda r: r[5])
    for i in range(0, len(rows), 13):
        spark.createDataFrame(rows[i : i + 13], SAMPLES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    live, batch = stream(spark, f"{tmp_path}/in")
    proc = type("Rules", (stateful.AlarmProcessor,), {"rules": {"load_average": 5000.0}, "hold_us": 60_000_000})
    columns = ["x_load_average", "mem_usage", "cpu_usage", "rx_errors", "tx_errors", "rx_dropped", "x_throttled_time", "x_mem_failcnt"]

    def alarms_of(rows):
        return stateful.keyed_ordered(rows, ["machine_name", "container_name"], "timestamp", ["partition", "offset"], columns, proc,
                                      "metric string, ts_us bigint, transition string, value double")

    got = run_to_end(spark, live, "timestamp", "10 minutes", alarms_of, str(tmp_path))
    rules = spark.createDataFrame([("load_average", 5000.0, "major")], "metric string, max_value double, severity string")
    want = alarms.damped_alarms(alarms.threshold_breaches(batch, rules), 60)
    assert {r.transition for r in want.collect()} == {"raise", "clear"}
    same(got.withColumn("ts", F.timestamp_micros("ts_us")), want, ["container_name", "metric", "ts", "transition", "value"])


def test_minutes_equal_batch(spark, samples, tmp_path):
    live, batch = stream(spark, samples)

    def minutes(rows):
        return timeseries.live_examples(stateful.keyed_ordered(
            rows, ["machine_name", "container_name"], "timestamp", ["partition", "offset"], ["cpu_usage", "mem_usage", "rx_bytes", "rx_errors"],
            stateful.MinuteProcessor, "window_start bigint, cpu_cores double, mem_mb double, rx_mbps double, rx_errors bigint",
        ))

    got = run_to_end(spark, live, "timestamp", "10 minutes", minutes, str(tmp_path))
    sessions = spark.createDataFrame([], "timestamp timestamp, code long")
    want = timeseries.examples_per_minute(batch, sessions)
    assert want.count() > 100
    same(got, want, ["example_id", "window_start", "machine", "container", "hour", "cpu_cores", "mem_mb", "rx_mbps", "rx_errors"])
