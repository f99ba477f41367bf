"""Jobs compared with small hand-made cases and plain versions over all pairs."""

import random
from datetime import datetime, timedelta, timezone
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from corescope.operators import alarms, flows, ordered, sessions, subscribers, timeseries
from corescope.plans import telemetry, training
from corescope.sources import broker
from corescope.sources import feed as fd

T0 = datetime(2026, 11, 2, 10, tzinfo=timezone.utc)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def micros(ts):
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_percentiles_and_ranks_are_exact(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(400_001).select((F.col("id") % 3).alias("k"), F.pmod(F.xxhash64("id"), F.lit(10**12)).cast("double").alias("x"))
        values = df.toPandas().groupby("k").x.apply(np.array)
        for row in ordered.percentiles(df, ["k"], "x", [0.05, 0.5, 0.95]).collect():
            assert [row.q0, row.q1, row.q2] == pytest.approx(list(np.percentile(values[row.k], [5, 50, 95])))
        for row in ordered.select_ranks(df, ["k"], "x", [(1, 2)]).collect():
            assert row.q0 == np.sort(values[row.k])[-(-len(values[row.k]) // 2) - 1]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_numbers_match_plain_order(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, "a", "b"]), at(rng.randrange(20_000)), i) for i in range(500)]
    got = ordered.numbered_in_order(spark.createDataFrame(rows, "k string, ts timestamp, o long"), ["k"], ["ts", "o"], "n", 900).collect()
    for key in (None, "a", "b"):
        own = sorted((micros(r.ts), r.o, r.n) for r in got if r.k == key)
        assert [n for *_, n in own] == list(range(1, len(own) + 1))


def test_anomaly_blocks_match_one_window(spark):
    rng = random.Random(2)
    rows = [("t", 0, i, "m", "c", at(i), rng.random()) for i in range(300)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, machine_name string, container_name string, timestamp timestamp, cpu_cores double")
    small, whole = ({r.offset: r.score for r in alarms.anomaly_scores(df, 20, 2.0, block).collect()} for block in (25, 10_000))
    assert small.keys() == whole.keys() and sum(v is not None for v in whole.values()) == 280
    assert all(small[i] == pytest.approx(whole[i]) for i in whole)


def test_flows_meet_every_lease_of_their_time(spark):
    rng, flow_rows, lease_rows = random.Random(3), [], []
    for i in range(60):
        start = rng.randrange(-200_000, 200_000)
        end = rng.choice([None, start, start + rng.randrange(1, 300_000)])
        lease_rows.append((i, f"u{i}", 1, None, "d", f"10.0.0.{i % 4}", at(start), end if end is None else at(end)))
    for i in range(80):
        flow_rows.append((i, f"10.0.0.{i % 5}", at(rng.choice([rng.randrange(-200_000, 400_000), 0]))))
    leases = spark.createDataFrame(lease_rows, "lease_id long, imsi string, sst int, sd string, dnn string, ip string, valid_from timestamp, valid_to timestamp")
    got = flows.attribute_flows(spark.createDataFrame(flow_rows, "id int, client_ip string, first_seen timestamp"), leases)
    want = [(f[0], l[0]) for f in flow_rows for l in lease_rows if f[1] == l[5] and l[6] <= f[2] and (l[7] is None or f[2] < l[7])]
    assert sorted((r.id, r.lease_id) for r in got.collect()) == sorted(want)


def test_sessions_by_tracking_area(spark):
    sla = [("t", 0, i, at(t), imsi, ok, not ok, x) for i, (t, imsi, ok, x) in enumerate([
        (10, "imsi-1", True, 1.0), (20, "1", False, 3.0), (4000, "1", True, None), (5, "1", True, 2.0), (30, None, True, 5.0), (30, "2", True, 6.0)])]
    tunnels = [("g", 0, 1, at(10), "1", 7), ("g", 0, 2, at(10), "imsi-1", 8), ("g", 0, 3, at(3000), "1", 9), ("g", 0, 4, at(1), "2", None)]
    record = "topic string, partition int, offset long, timestamp timestamp, imsi string, "
    got = sessions.tracking_area_quality(
        spark.createDataFrame(sla, record + "success boolean, breached boolean, time double"), spark.createDataFrame(tunnels, record + "tac int"))
    rows = sorted((r.tac or 0, r.sessions, r.subscribers, r.failed, r.breached, r.median_time) for r in got.collect())
    assert rows == [(0, 3, 2, 0, 0, median([2.0, 5.0, 6.0])), (8, 2, 1, 1, 1, 2.0), (9, 1, 1, 0, 0, None)]


def test_trace_counts_each_record_once(spark):
    r = "topic string, partition int, offset long, "
    s = spark.createDataFrame([("s", 0, 1, "imsi-01", at(5)), ("s", 0, 2, None, at(5))], r + "imsi string, timestamp timestamp")
    t = spark.createDataFrame([("g", 0, 1, "01", at(1))], r + "imsi string, timestamp timestamp")
    f = spark.createDataFrame([("f", 0, 1, "01", at(3)), ("f", 0, 1, "01", at(3)), ("f", 0, 1, "2", at(3))], r + "imsi string, first_seen timestamp")
    n = spark.createDataFrame([("l", 0, 1, "imsi-01 and imsi-01, imsi-2", at(9)), ("l", 0, 2, "IMSI-01", at(9)), ("l", 0, 3, None, at(9))], r + "message string, log_time timestamp")
    got = sorted((x.imsi, x.seq, x.source) for x in subscribers.subscriber_trace(s, t, f, n).collect())
    assert got == [("01", 1, "tunnel"), ("01", 2, "flow"), ("01", 3, "session"), ("01", 4, "log"), ("2", 1, "flow"), ("2", 2, "log")]


def test_examples_of_a_minute(spark):
    columns = "topic string, partition int, offset long, machine_name string, container_name string, timestamp timestamp, cpu_usage long, mem_usage long, rx_bytes long, rx_errors long"
    rows = [("t", 0, i, "m", "c", at(t), cpu, 2_000_000, rx, e) for i, (t, cpu, rx, e) in enumerate([(0, 0, 0, 5), (20, 10**10, 10**6, 6), (40, 4 * 10**10, None, 2), (60, 5 * 10**10, 1, 2)])]
    done = spark.createDataFrame([(at(3), 200), (at(4), 500), (at(5), None)], "timestamp timestamp, code int")
    first, second = timeseries.examples_per_minute(spark.createDataFrame(rows, columns), done).orderBy("window_start").collect()
    assert (first.cpu_cores, first.mem_mb, first.rx_mbps, first.rx_errors, first.attempts, first.failures) == (1.0, 2.0, 8 / 20, 3, 3.0, 1.0)
    assert (first.hour, second.cpu_cores, second.rx_mbps, second.attempts) == (10, 0.5, None, 0.0)


def test_threshold_breaches(spark):
    columns = ("topic string, partition int, offset long, machine_name string, container_name string, timestamp timestamp, cpu_usage long, mem_usage long, "
               "rx_bytes long, rx_errors long, rx_dropped long, tx_bytes long, tx_errors long, tx_dropped long, x_load_average long, x_throttled_time long, x_mem_failcnt long")
    rows = [("t", 0, i, "m", "c", at(10 * i), i * 2 * 10**10, 50 * i, 0, 0, 0, 0, 0, 0, None, 0, 0) for i in range(3)]
    rules = spark.createDataFrame([("cpu_cores", 2.0, "major"), ("memory_usage", 50.0, "minor"), ("load_average", 1.0, "minor")], "metric string, max_value double, severity string")
    got = {(r.offset, r.metric): r.breached for r in alarms.threshold_breaches(spark.createDataFrame(rows, columns), rules).collect()}
    assert got[2, "memory_usage"] is True and got[1, "memory_usage"] is False
    assert got[1, "cpu_cores"] is False and not got.get((0, "cpu_cores")) and not got.get((1, "load_average"))


def test_broker_options_and_columns(spark):
    options = broker.subscription_options("host:9092", ["nf-logs", "ue-sessions"])
    assert options["subscribe"] == "nf-logs,ue-sessions" and options["startingOffsets"] == "earliest" and options["kafka.bootstrap.servers"] == "host:9092"
    records = spark.createDataFrame([(bytearray("ké", "utf-8"), bytearray(b""), "t", 1, 5, T0, 0), (None, None, "t", 1, 6, T0, 0)],
                                    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    rows = broker.as_bus_records(records)
    assert rows.schema.simpleString() == fd.ENVELOPE_SCHEMA.simpleString()
    assert [(r.key, r.value, r.offset) for r in rows.collect()] == [("ké", "", 5), (None, None, 6)]


def test_published_records_can_be_read_back(spark, tmp_path):
    rows = spark.createDataFrame([("t", T0, None, '{"line":"é"}')], "topic string, timestamp timestamp, key string, value string")
    broker.publish(rows, path=f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").collect() == rows.collect()
    with pytest.raises(ValueError):
        broker.publish(rows)


def test_training_jobs_on_stored_tables(spark, data_root):
    base = f"{data_root}/sf0.01"
    stored = training.training_examples_ingest(spark, base)
    assert stored.count() == spark.read.parquet(f"{base}/kpi_examples.parquet").count()
    share = stored.where("split = 'train'").count() / stored.count()
    assert 0.55 < share < 0.78
    assert {r.column_name for r in training.compare_profiles(spark, base).collect()} == set(stored.columns) - {"split"}
    assert {r.anomaly for r in training.validate_examples(spark, base).collect()} <= {"unknown_value", "null_in_required"}
    whole = training.evaluate_accuracy(spark, base).where("slice_column = 'all'").first()
    assert whole.examples == stored.where("split = 'eval'").count() and whole.accuracy >= 0.6


def test_new_jobs_run_on_stored_tables(spark, data_root):
    base = f"{data_root}/sf0.001"
    records = telemetry.bus.flow_records(telemetry._feed(spark, base), spark.read.parquet(f"{base}/app_ports.parquet")).count()
    assert telemetry.flow_daily_summary(spark, base).agg(F.sum("flows")).first()[0] == records
    assert telemetry.tracking_area_quality(spark, base).agg(F.sum("sessions")).first()[0] == telemetry.session_sla(spark, base).where("timestamp is not null").count()
    trace = telemetry.subscriber_trace(spark, base)
    assert trace.count() == trace.select("imsi", "seq").distinct().count() > 0
    assert telemetry.examples_from_telemetry(spark, base).count() > 0
