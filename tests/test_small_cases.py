"""Operators on a few made-up rows, with results worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.ml.linalg import SparseVector

from corescope.operators import capacity, features, flows, logs, models, timeseries, validation
from corescope.sources import bus, subscribers
from corescope.sources import feed as fd

RECORD = "topic string, partition int, offset long, "
EXAMPLE = ("example_id long, window_start long, machine string, container string, hour int, cpu_cores double, mem_mb double, "
           "rx_mbps double, rx_errors long, slice string, attempts double, failures double")


def at(seconds):
    return dt.datetime(2026, 11, 2) + dt.timedelta(seconds=seconds)


def bus_rows(spark, topic, values):
    return spark.createDataFrame([(topic, 0, i, at(i), None, v if v is None else json.dumps(v)) for i, v in enumerate(values)], fd.ENVELOPE_SCHEMA)


def example(i, **values):
    row = dict(example_id=i, window_start=0, machine="m", container="amf", hour=0, cpu_cores=1.0, mem_mb=1.0, rx_mbps=1.0, rx_errors=0,
               slice="1", attempts=10.0, failures=0.0)
    return tuple({**row, **values}.values())


# ---------------------------------------------------------------- records of the bus

def test_node_metrics_need_neither_memory_nor_interface(spark):
    sample = {"timestamp": "2026-11-02T00:00:07Z", "machine_name": "m", "container_Name": "amf", "container_stats": {
        "cpu": {"usage": {"total": 9, "user": 5, "system": 4}}, "network": {n: i for i, n in enumerate(
            ["rx_bytes", "tx_bytes", "rx_dropped", "tx_dropped", "rx_errors", "tx_errors"])}}}
    rows = bus_rows(spark, "container-metrics", [sample, {**sample, "container_Name": "AMF"}, None])
    got = bus.node_metrics(bus.metric_records(rows)).drop(*fd.RECORD_KEY).collect()
    assert [tuple(r) for r in got] == [(at(7), "amf", 5, 4, None, 0, 1, 2, 3, 4, 5)]


def test_syslog_messages_take_their_time_from_the_bus(spark):
    rows = bus_rows(spark, "syslog-messages", [{"host": "h", "ident": "cron", "message": "m"}, {}, ["h"], None])
    got = bus.syslog_messages(rows).orderBy("offset").collect()
    assert [tuple(r)[3:] for r in got] == [(at(0), "h", "cron", "m"), (at(1), None, None, None)]


def test_several_routes_in_one_pass_equal_one_route_each(spark, data_root):
    feed = fd.read_feed(spark, f"{data_root}/sf0.001/telemetry_feed.parquet")
    routes = [name for name, _ in fd.ROUTES]
    for name, rows in bus.stored_routes(feed, *routes).items():
        alone = fd.decode_route(feed, name)
        assert rows.count() == alone.count() > 0 and rows.select(alone.columns).exceptAll(alone).isEmpty()


def test_health_signals_one_row_each(spark):
    columns = "x_load_average long, x_throttled_time long, mem_usage long, x_mem_failcnt long, x_net_rx_errors long, x_net_tx_errors long"
    rows = spark.createDataFrame([("t", 0, 1, "m", "amf", at(0), 7, None, 5, 0, None, 2)], RECORD + "machine_name string, container_name string, timestamp timestamp, " + columns)
    got = {r.metric: r.value for r in timeseries.health_metrics(rows).collect()}
    assert got == {"load_average": 7, "memory_usage": 5, "memory_failcnt": 0, "tx_errors": 2}


def test_gap_is_a_step_of_over_twice_the_normal_one(spark):
    times = [("m", None, at(s)) for s in (0, 5, 10, 20, 31, 36)] + [("m", "b", at(0)), ("m", "b", at(900))]
    got = timeseries.sample_gaps(spark.createDataFrame(times, "machine_name string, container_name string, timestamp timestamp")).collect()
    assert [(r.container_name, r.gap_start, r.gap_end, r.missing_seconds) for r in got] == [(None, at(20), at(31), 6.0)]


# ---------------------------------------------------------------- logs and faults

def nf_lines(spark, rows):
    return spark.createDataFrame(rows, "log_time timestamp, container_name string, level string, message string")


def syslog_rows(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, host string, severity int, program string, message string")


def test_severity_filter_puts_both_sources_on_one_scale(spark):
    nf = nf_lines(spark, [(at(0), "amf", "WARN", "w"), (at(1), "amf", "INFO", "i"), (at(2), "amf", "ERRO", "e"), (at(3), "amf", None, "n")])
    system = syslog_rows(spark, [(at(4), "h", 4, "p", "four"), (at(5), "h", 5, "p", "five"), (at(6), "h", None, "p", "none")])
    got = sorted((r.source, r.origin, r.severity, r.message) for r in logs.filter_severity(nf, system).collect())
    assert got == [("nf_log", "amf", 3, "e"), ("nf_log", "amf", 4, "w"), ("syslog", "h", 4, "four")]


def test_published_syslog_keeps_unparsed_lines(spark):
    lines = [(at(9), "r", "<27>Nov  2 00:00:01 host-1 cron[4]: job done"), (at(9), "r", "-- MARK --")]
    rows = logs.publish_json(logs.parse_syslog_lines(spark.createDataFrame(lines, "received_at timestamp, relay string, line string"))).collect()
    assert [(r.topic, r.timestamp, r.key, json.loads(r.value)) for r in rows] == [
        ("syslog-messages", at(1), "host-1", {"host": "host-1", "ident": "cron", "message": "job done"}),
        ("syslog-unparsed", at(9), None, {"line": "-- MARK --"}),
    ]


# ---------------------------------------------------------------- capacity and flows

def test_load_next_to_demand(spark):
    cpu = [(0, 0), (100, 50), (200, 250), (400, 20)]  # seconds, CPU seconds used so far; the last one restarted
    rows = spark.createDataFrame([("t", 0, i, "m", "amf", at(s), used * 10**9) for i, (s, used) in enumerate(cpu)],
                                 RECORD + "machine_name string, container_name string, timestamp timestamp, cpu_usage long")
    done = spark.createDataFrame([(at(1), True), (at(2), False), (at(3), None), (None, True)], "timestamp timestamp, success boolean")
    got = capacity.load_vs_demand(rows, done).orderBy("window_start").collect()
    assert [tuple(r)[2:] for r in got] == [(at(0), 250 / 200, 3, 1), (at(300), 20 / 200, 0, 0)]


def test_headroom_follows_the_line(spark):
    load = [("m", "amf", 0.5 + s / 100, s) for s in (10, 20, 60)] + [("m", "smf", x, 5) for x in (1.0, 2.0)] + [("m", "upf", 2.0 - s / 10, s) for s in (1, 2)]
    limits = spark.createDataFrame([("amf", 2.0), ("smf", 4.0), ("upf", 4.0)], "name string, cpu_limit_cores double")
    got = {r.container_name: r for r in capacity.capacity_headroom(
        spark.createDataFrame(load, "machine_name string, container_name string, load_cores double, sessions long"), limits).collect()}
    amf = got["amf"]
    assert (amf.slope, amf.intercept, amf.r2, amf.saturation_sessions) == pytest.approx((0.01, 0.5, 1.0, 150.0))
    assert (got["smf"].slope, got["smf"].saturation_sessions, got["smf"].peak_load_cores) == (None, None, 2.0)
    assert got["upf"].slope == pytest.approx(-0.1) and got["upf"].saturation_sessions is None


def test_flows_alarm_strictly_below_the_target(spark):
    rows = [("f", 0, i, at(0), "10.0.0.1", "192.0.2.1", app, rate) for i, (app, rate) in enumerate(
        [("web", 99.0), ("web", 100.0), ("dns", 1.0), ("unknown", 1.0), ("web", None)])]
    ports = spark.createDataFrame([("web", 100), ("web", 50), ("dns", None)], "application string, min_throughput_bps long")
    alarms = flows.flow_sla_alarms(spark.createDataFrame(
        rows, RECORD + "first_seen timestamp, client_ip string, server_ip string, application string, throughput_bps double"), ports)
    assert [(r.offset, r.min_throughput_bps) for r in alarms.collect()] == [(0, 100)]


def test_peak_rate_against_plan(spark):
    rows = [("1", 1, None, "net", True, 50.0), ("1", 1, None, "net", True, 80.0), ("1", 1, None, "net", False, 5.0), ("2", 1, "a", "net", True, 7.0)]
    attributed = spark.createDataFrame(rows, "imsi string, sst int, sd string, dnn string, downlink boolean, throughput_bps double")
    plans = spark.createDataFrame([("1", 1, None, "net", 100, 0), ("2", 1, None, "net", 100, 10)],
                                  "imsi string, sst int, sd string, dnn string, downlink_bps long, uplink_bps long")
    got = {r.imsi: tuple(r)[4:] for r in flows.delivered_vs_plan(attributed, plans).collect()}
    assert got == {"1": (3, 80.0, 5.0, 100, 0, 0.8, None), "2": (1, 7.0, None, None, None, None, None)}


def test_plans_one_row_for_each_slice_and_network(spark):
    rates = {"sessionAmbr": {"uplink": "1 Gbps", "downlink": "unlimited"}, "5gQosProfile": {"5qi": 9, "priorityLevel": 8}}
    profile = {"plmnID": "00101", "ueId": "imsi-7", "SessionManagementSubscriptionData": [
        {"singleNssai": {"sst": 1, "sd": "aa"}, "dnnConfigurations": {"internet": rates, "ims": rates}}, {"singleNssai": {"sst": 2}, "dnnConfigurations": {"internet": rates}}]}
    rows = spark.createDataFrame([("imsi-7", "00101", at(0), json.dumps(profile))], "ue_id string, plmn_id string, updated_at timestamp, profile string")
    got = subscribers.subscriber_plans(subscribers.current_profiles(rows)).collect()
    assert sorted((r.imsi, r.sst, r.sd or "", r.dnn, r.uplink_bps, r.downlink_bps) for r in got) == [
        ("7", 1, "aa", "ims", 10**9, None), ("7", 1, "aa", "internet", 10**9, None), ("7", 2, "", "internet", 10**9, None)]


# ---------------------------------------------------------------- training examples

def test_profile_and_skew(spark):
    nan = float("nan")
    rows = [("train", x, t) for x, t in [(1.0, "b"), (3.0, "a"), (nan, "a"), (None, "b"), (0.0, None)]] + [("eval", 5.0, "c")]
    found = validation.profile(spark.createDataFrame(rows, "split string, x double, t string"))
    got = {(r.split, r.column_name): r for r in found.collect()}
    x, t = got["train", "x"], got["train", "t"]
    assert (x.rows, x.missing, x.nan_count, x.zeros, x.min, x.median, x.max, x.distinct_values) == (5, 1, 1, 1, 0.0, 1.0, 3.0, 4)
    assert (x.mean, x.stddev) == pytest.approx((4 / 3, (14 / 9) ** 0.5))
    assert (t.missing, t.mean, t.median, t.distinct_values, t.top_value, t.top_count) == (1, None, None, 2, "a", 2)
    side = {r.column_name: r for r in validation.compare_profiles(found).collect()}
    assert (side["x"].train_missing_ratio, side["x"].eval_missing_ratio, side["x"].eval_mean) == (0.2, 0.0, 5.0)
    assert side["x"].mean_shift == pytest.approx((5 - 4 / 3) / (14 / 9) ** 0.5) and side["t"].mean_shift is None


def test_expectations_and_their_breaches(spark):
    train = spark.createDataFrame([(1, "b", 1.0), (2, "a", None)], "i long, t string, x double")
    expected = validation.infer_expectations(train)
    assert sorted(tuple(r) for r in expected.collect()) == [("i", "bigint", True, None), ("t", "string", True, ["a", "b"]), ("x", "double", False, None)]
    other = spark.createDataFrame([(None, "a", 1), (3, "z", 1), (4, None, 1)], "i long, t string, extra int")
    got = sorted(tuple(r) for r in validation.validate_examples(other, expected).collect())
    assert got == [("extra", "new_column", 3), ("i", "null_in_required", 1), ("t", "null_in_required", 1), ("t", "unknown_value", 1), ("x", "missing_column", 3)]
    assert validation.validate_examples(train, expected).isEmpty()


def test_query_examples_label_and_calendar(spark):
    rows = spark.createDataFrame([example(1, window_start=86_400 * 31 + 7200, failures=3.0), example(2, attempts=None, failures=None)], EXAMPLE)
    got = features.query_examples(rows, rate=1.0).orderBy("example_id").collect()
    assert [(r.month, r.hour, r.weekday, r.label) for r in got] == [(2, 2, 1, 1), (1, 0, 5, 0)]


def test_vocabulary_and_fitted_features(spark):
    names = ["amf", "smf", "smf", "upf", "upf"]
    train = spark.createDataFrame([example(i, container=n, cpu_cores=float(i), hour=i) for i, n in enumerate(names)], EXAMPLE)
    fitted = features.FeatureTransform.fit(train)
    assert fitted.vocabularies["container"] == ["smf", "upf", "amf"]
    rows = spark.createDataFrame([example(1, container="upf", cpu_cores=2.0), example(2, container="new", hour=30, failures=9.0)], EXAMPLE)
    known, new = features.FeatureTransform.from_json(fitted.to_json()).transform(rows).orderBy("example_id").collect()
    assert (known.container_xf, known.cpu_cores_xf, known.label) == (1, 0.0, 0)
    assert 3 <= new.container_xf < 13 and new.hour_xf[0] == 1.0 and new.label == 1
    assert new.cpu_cores_xf == pytest.approx(-1 / 2**0.5)


def test_models_learn_save_and_score_alike(spark, tmp_path):
    rows = spark.createDataFrame([example(i, cpu_cores=float(i % 2), container=f"c{i % 40}", failures=9.0 * (i % 2)) for i in range(120)], EXAMPLE)
    fitted = features.FeatureTransform.fit(rows)
    table = fitted.transform(rows)
    vector = models.with_features(table, fitted).first().features
    assert isinstance(vector, SparseVector) and vector.size == models.feature_count(fitted)
    assert len(vector.indices) <= len(fitted.spec.dense) + 4
    raw = rows.drop("attempts", "failures")
    for train in (models.train_linear, models.train_network):
        model = train(table, fitted)
        model.save(spark, f"{tmp_path}/{model.kind}")
        before = {r.example_id: r.probability for r in model.score(raw).collect()}
        after = {r.example_id: r.probability for r in models.TrainedModel.load(spark, f"{tmp_path}/{model.kind}").score(raw).collect()}
        assert before == pytest.approx(after) and all((p >= 0.5) == (i % 2 == 1) for i, p in after.items())
