"""Operators on small hand-built inputs with hand-computed answers, and
bucketed helpers against brute force."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from corescope.functions.timecols import floor_time
from corescope.operators import alarms, features, logs, models, ordered, timeseries
from corescope.operators.flows import lease_conflicts
from corescope.sources import subscribers

T0 = dt.datetime(2026, 11, 2, 0, 0, 0)


def at(s):
    return T0 + dt.timedelta(seconds=s)


def samples(spark, rows):
    schema = ("topic string, partition int, offset bigint, machine_name string, container_name string, "
              "timestamp timestamp, cpu_usage bigint, mem_usage bigint, rx_bytes bigint, rx_errors bigint, "
              "rx_dropped bigint, tx_bytes bigint, tx_errors bigint, tx_dropped bigint")
    return spark.createDataFrame(rows, schema)


def test_counter_rates_survive_restart(spark):
    rows = [("m", 0, i, "h", "amf", at(5 * i), None, 1, rx, 0, 0, 0, 0, 0) for i, rx in enumerate([100, 150, 20])]
    r = timeseries.counter_rates(samples(spark, rows)).orderBy("timestamp").collect()
    assert [x.rx_bytes_per_s for x in r] == [None, 10.0, 4.0]


def test_daily_summary_counts_fallen_counter(spark):
    rows = [("m", 0, i, "h", "amf", at(5 * i), None, m, rx, 0, 0, 0, 0, 0)
            for i, (rx, m) in enumerate([(100, 5), (150, None), (20, 9)])]
    r = timeseries.daily_container_summary(samples(spark, rows)).collect()[0]
    assert (r.samples, r.peak_mem_usage, r.rx_bytes) == (3, 9, 70)


def breaches(spark, flags, step=5):
    rows = [("m", 0, i, "h", "amf", at(step * i), "cpu_cores", float(i), bool(f)) for i, f in enumerate(flags)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, machine_name string, "
                                       "container_name string, timestamp timestamp, metric string, value double, breached boolean")


def test_damped_alarms_example(spark):
    out = alarms.damped_alarms(breaches(spark, [1, 0, 1, 1, 1, 0, 1, 0, 0, 0]), hold_seconds=10).orderBy("ts").collect()
    assert [(r.ts, r.transition) for r in out] == [(at(20), "raise"), (at(45), "clear")]


def test_damped_alarms_across_buckets(spark):
    # a one-minute flap at minutes 30-31 is ignored; the long clear run flips at minute 36
    flags = [1] * 30 + [0] * 2 + [1] * 2 + [0] * 30
    out = alarms.damped_alarms(breaches(spark, flags, step=60), hold_seconds=120, bucket_seconds=300).orderBy("ts").collect()
    assert [(r.ts, r.transition) for r in out] == [(at(120), "raise"), (at(36 * 60), "clear")]


def test_anomaly_scores_need_full_lookback(spark):
    vals = [1.0, 2.0, 1.0, 2.0, 10.0]
    rows = [("m", 0, i, "h", "amf", at(i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, machine_name string, "
                                     "container_name string, timestamp timestamp, cpu_cores double")
    out = alarms.anomaly_scores(df, lookback=4, z=3).orderBy("offset").collect()
    assert [r.score for r in out[:4]] == [None] * 4
    assert abs(out[4].score - 17.0) < 1e-9 and out[4].flagged


def test_previous_in_order_matches_plain_lag(spark):
    random.seed(3)
    rows = [("k%d" % random.randint(0, 3), at(random.randint(0, 20_000)), i, random.random()) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, o bigint, v double")
    got = ordered.previous_in_order(df, ["k"], ["ts", "o"], ["v"], bucket_seconds=700)
    w = Window.partitionBy("k").orderBy("ts", "o")
    want = df.withColumn("lag_v", F.lag("v").over(w))
    g = {r.o: r.prev_v for r in got.collect()}
    assert g == {r.o: r.lag_v for r in want.collect()}


def test_select_ranks_matches_sorting(spark):
    random.seed(5)
    vals = [("g%d" % (i % 3), float(random.randint(0, 50))) for i in range(301)]
    df = spark.createDataFrame(vals, "g string, x double")
    out = {r.g: (r.q0, r.q1) for r in ordered.select_ranks(df, ["g"], "x", [(1, 2), (9, 10)], partitions=5).collect()}
    for g in ("g0", "g1", "g2"):
        xs = sorted(x for k, x in vals if k == g)
        n = len(xs)
        assert out[g] == (xs[(n + 1) // 2 - 1], xs[-(-9 * n // 10) - 1])


def test_lease_conflicts_brute_force(spark):
    random.seed(11)
    leases = []
    for i in range(120):
        start = random.randint(0, 400_000)
        end = None if random.random() < 0.2 else start + random.randint(-10, 90_000)
        leases.append((i, "imsi%d" % i, "10.0.0.%d" % random.randint(1, 6), at(start), None if end is None else at(end)))
    df = spark.createDataFrame(leases, "lease_id bigint, imsi string, ip string, valid_from timestamp, valid_to timestamp")
    got = {(r.lease_id_a, r.lease_id_b) for r in lease_conflicts(df, bucket_seconds=50_000).collect()}
    inf = dt.datetime.max
    want = set()
    for a in leases:
        for b in leases:
            if a[0] < b[0] and a[2] == b[2] and max(a[3], b[3]) < min(a[4] or inf, b[4] or inf):
                want.add((a[0], b[0]))
    assert got == want


def test_syslog_parse(spark):
    # made-up relay lines for the test
    lines = [(dt.datetime(2026, 1, 1, 0, 5), "r", "<27>Dec 31 23:59:58 host-1 kernel[42]: link down\r"),
             (dt.datetime(2026, 11, 2), "r", "-- MARK --"),
             (dt.datetime(2026, 11, 2), "r", "Nov  2 00:00:01 host-2 cron: job  ")]
    df = spark.createDataFrame(lines, "received_at timestamp, relay string, line string")
    out = logs.parse_syslog_lines(df).collect()
    assert (out[0].facility, out[0].severity, out[0].ts, out[0].pid, out[0].message) == (3, 3, dt.datetime(2025, 12, 31, 23, 59, 58), 42, "link down")
    assert out[1].ts is None and out[1].message == "-- MARK --"
    assert (out[2].facility, out[2].host, out[2].program, out[2].message) == (None, "host-2", "cron", "job")


def test_profile_merge_any_order(spark):
    # made-up provisioning history for the test
    hist = [(" imsi-1", "001", at(1), "{a}"), ("imsi-1", "001", at(2), None), ("imsi-2", "001", at(1), "{b}"),
            ("imsi-2", "001", at(1), "{c}"), ("imsi-3", "001", at(5), "{d}")]
    df = spark.createDataFrame(hist, "ue_id string, plmn_id string, updated_at timestamp, profile string")
    once = subscribers.current_profiles(df)
    state = subscribers.merge_profiles(None, df.where(F.col("updated_at") > at(1)))
    state = subscribers.merge_profiles(state, df.where(F.col("updated_at") <= at(1)))
    again = state.where(F.col("profile").isNotNull())
    assert sorted((r.ue_id, r.profile) for r in once.collect()) == [("imsi-2", "{c}"), ("imsi-3", "{d}")]
    assert sorted((r.ue_id, r.profile) for r in again.collect()) == [("imsi-2", "{c}"), ("imsi-3", "{d}")]


def test_window_edges(spark):
    df = spark.createDataFrame([(at(9.999),), (at(10),)], "ts timestamp")
    starts = [r[0] for r in df.select(floor_time(F.col("ts"), 10)).collect()]
    assert starts[0] != starts[1]


def test_feature_rules(spark):
    ex = spark.createDataFrame(
        [(1, 1.0, 2.0, 10.0, 24), (2, 3.0, 3.0, 10.0, -1), (3, 5.0, 1.0, None, 5), (4, 7.0, 1.0, float("nan"), 23),
         (5, float("nan"), float("nan"), 10.0, 0)],
        "example_id bigint, x double, failures double, attempts double, hour int")
    labels = [r[0] for r in features.fill_missing(ex).orderBy("example_id").select(
        features.ratio_label(F.col("failures"), F.col("attempts"))).collect()]
    assert labels == [0, 1, 1, 0, 0]
    hot = [r[0] for r in ex.orderBy("example_id").select(features.one_hot(F.col("hour"), 24)).collect()]
    assert hot[0][0] == 1.0 and hot[1][0] == 1.0 and hot[2][5] == 1.0 and sum(hot[3]) == 1.0 and len(hot[3]) == 24
    means, stds = features.fit_z_score(spark.createDataFrame([(1.0,), (3.0,)], "x double"), ["x"])
    assert (means["x"], stds["x"]) == (2.0, 1.0)


def test_quantile_boundaries_and_buckets(spark):
    train = spark.createDataFrame([(float(v),) for v in range(1, 11)] + [(float("nan"),)], "rx_mbps double")
    b = features.fit_quantile_boundaries(train, "rx_mbps", 10)
    assert b == [float(v) for v in range(1, 10)]
    spec = features.FeatureSpec()
    t = features.FeatureTransform(spec, {"cpu_cores": 0.0, "mem_mb": 0.0, "rx_errors": 0.0},
                                  {"cpu_cores": 0.0, "mem_mb": 0.0, "rx_errors": 0.0}, b, {"container": [], "slice": []})
    vals = spark.createDataFrame([(0.5,), (1.0,), (9.5,), (float("nan"),)], "rx_mbps double")
    assert [r[0] for r in vals.select(t.bucket_column()).collect()] == [0, 1, 9, None]


def test_publish_gate():
    assert not models.passes(0.59, None)
    assert models.passes(0.60, None)
    assert models.passes(0.70, 0.70)
    assert not models.passes(0.70, 0.71)
