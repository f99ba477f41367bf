"""Decoding, routing and inventory rules on small hand-built bus records."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from corescope.sources import bus
from corescope.sources import feed as fd

T0 = dt.datetime(2026, 11, 2, 0, 0, 0)


def metric(name, interfaces=None, memory=True, ts="2026-11-02T00:00:01.123456789Z", machine="core-01-1"):
    stats = {"cpu": {"usage": {"total": 10, "user": 7, "system": 3}, "cfs": {"throttled_time": 0}, "load_average": 5},
             "network": {"rx_bytes": 1, "rx_errors": 0, "rx_dropped": 0, "tx_bytes": 2, "tx_errors": 0, "tx_dropped": 0}}
    if memory:
        stats["memory"] = {"usage": 100, "failcnt": 0}
    if interfaces is not None:
        stats["network"]["interfaces"] = interfaces
    doc = {"timestamp": ts, "machine_name": machine, "container_stats": stats}
    if name is not None:
        doc["container_Name"] = name
    return json.dumps(doc)


def iface(name, rx=5):
    return {"name": name, "rx_bytes": rx, "rx_errors": 0, "rx_dropped": 0, "tx_bytes": 1, "tx_errors": 0, "tx_dropped": 0}


def feed_of(spark, values, topic="container-metrics"):
    rows = [(topic, 0, i, T0 + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, fd.ENVELOPE_SCHEMA)


def test_exact_inventory(spark):
    names = ["amf", "upf", "ud", "/amf", None]
    f = feed_of(spark, [metric(n, [iface("eth0")]) for n in names])
    got = bus.filter_inventory(bus.metric_records(f)).select("offset").collect()
    assert sorted(r.offset for r in got) == [0, 1]


def test_substring_inventory(spark):
    names = ["amf", "upf", "ud", "f", "", "amf-1"]
    f = feed_of(spark, [metric(n, [iface("eth0")]) for n in names])
    got = bus.match_inventory(bus.metric_records(f)).groupBy("offset").count().collect()
    counts = {r["offset"]: r["count"] for r in got}
    assert [counts.get(i, 0) for i in range(6)] == [1, 0, 2, 6, 11, 0]


def test_interface_choice(spark):
    values = [
        metric("amf", None),
        metric("amf", []),
        metric("amf", [iface("lo")]),
        metric("amf", [iface("veth0a", 9), iface("eth0", 7)]),
    ]
    f = feed_of(spark, values)
    rows = bus.pick_interface(bus.metric_records(f)).collect()
    assert [(r.offset, r.position, r.rx_bytes) for r in rows] == [(3, 1, 7)]


def test_rejections_and_drops(spark):
    # deliberately broken payloads, made up for the test
    values = ["{bad", "", "[1]", "null", metric("amf", [iface("eth0")], memory=False),
              metric("amf", [iface("eth0")], ts="yesterday"), metric("nope", [iface("eth0")]), metric("amf", [iface("eth0")])]
    f = feed_of(spark, values)
    d = fd.decode_route(f, "metrics").select("offset", "outcome", "reason").orderBy("offset").collect()
    assert [(r.outcome, r.reason) for r in d] == [
        ("rejected", "not_object")] * 4 + [("rejected", "invalid_field")] * 2 + [("dropped", None), ("written", None)]


def test_replays_are_removed_and_metrics_truncate_to_micros(spark):
    v = metric("amf", [iface("eth0")])
    f = feed_of(spark, [v]).unionByName(feed_of(spark, [v]))
    rows = bus.container_metrics(f).collect()
    assert len(rows) == 1
    assert rows[0].timestamp == dt.datetime(2026, 11, 2, 0, 0, 1, 123456)
    assert rows[0].mem_usage == 100 and rows[0].rx_bytes == 5


def test_session_rules(spark):
    # made-up subscriber records for the test
    values = ["{}", json.dumps({"timestamp": 1793577600.5, "imsi": "imsi-1", "response_code": 200, "response_time": 1}),
              json.dumps({"response_code": "200"}), json.dumps({"response_time": "slow"}), "[1]"]
    f = feed_of(spark, values, topic="ue-sessions")
    d = fd.decode_route(f, "sessions").orderBy("offset").collect()
    assert [(r.outcome, r.reason) for r in d] == [
        ("written", None), ("written", None), ("rejected", "invalid_field"), ("rejected", "invalid_field"),
        ("rejected", "not_object")]
    assert d[0].timestamp == T0 and d[0].imsi is None
    assert d[1].time == 1.0 and d[1].timestamp == dt.datetime(2026, 11, 2, 0, 0, 0, 500000)


def test_flow_orientation_and_throughput(spark):
    doc = {"8": "192.0.2.1", "12": "10.0.0.5", "7": 53, "11": 40000, "1": 100, "2": 1, "22": 1793577600, "21": 1793577600, "4": 17}
    f = feed_of(spark, [json.dumps(doc), json.dumps({**doc, "7": "53"})], topic="ip-flows")
    ports = spark.createDataFrame([(17, 53, "dns", 8000)], "protocol int, server_port int, application string, min_throughput_bps bigint")
    rows = bus.flow_records(f, ports).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.server_ip, r.server_port, r.client_ip, r.downlink, r.application, r.throughput_bps) == (
        "192.0.2.1", 53, "10.0.0.5", True, "dns", 800.0)


def test_routing_first_match_and_accounting(spark):
    rows = [("container-metrics-retry", 0, 1, T0, None, "{}"), ("debug-echo", 0, 2, T0, None, "{}"),
            ("ue-sessions", 0, 3, T0, None, "{}"), ("ue-sessions", 0, 3, T0, None, "{}")]
    f = spark.createDataFrame(rows, fd.ENVELOPE_SCHEMA)
    routed = {r.topic: r.route for r in fd.route_topics(f).collect()}
    assert routed == {"container-metrics-retry": "metrics", "ue-sessions": "sessions"}
    acc = {r.route: r for r in bus.complete_accounting(spark, bus.route_accounting(fd.route_outcomes(f))).collect()}
    assert len(acc) == 7
    assert acc["ue-sessions"].records == 1 and acc["ue-sessions"].written == 1
    assert acc["container-metrics"].rejected == 1 and acc["none"].dropped == 1
    for r in acc.values():
        assert r.records == r.written + r.rejected + r.dropped


def test_wrong_kinds_are_rejected(spark):
    flow = {"8": "192.0.2.1", "12": "10.0.0.5", "7": 53, "11": 40000, "1": 100, "2": 1, "22": 1793577600, "21": 1793577600, "4": 17}
    cases = [
        ("nf-logs", '{"log": 5}', "invalid_field"), ("nf-logs", '{"log": {"a": "x"}}', "invalid_field"), ("nf-logs", '{"log":"x"} junk', "not_object"),
        ("nf-logs", '{"log" : "x"}\n', None), ("ip-flows", json.dumps({**flow, "8": 1921}), "invalid_field"), ("ip-flows", json.dumps(flow), None),
        ("ue-sessions", '{"timestamp": 1, "response_time": "NaN"}', "invalid_field"), ("ue-sessions", '{"timestamp": 1, "response_time": 2}', None),
    ]
    rows = [(topic, 0, i, T0, None, value) for i, (topic, value, _) in enumerate(cases)]
    found = {r.offset: r.reason for r in fd.route_outcomes(spark.createDataFrame(rows, fd.ENVELOPE_SCHEMA)).collect()}
    assert [found[i] for i in range(len(cases))] == [reason for *_, reason in cases]
