"""Typed tables decoded from the bus, as batch DataFrames.

These are the rows the continuous ingest jobs write (see
``corescope.streaming.ingest``); batch jobs and reruns build them from the
stored bus with the same decoders, so stream and batch agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corescope.sources import feed as fd
from corescope.sources.tables import materialize

METRIC_EXTRA = [
    "bus_ts", "x_load_average", "x_throttled_time", "x_mem_failcnt", "x_cpu_user", "x_cpu_system",
] + ["x_net_" + c for c in ("rx_bytes", "rx_errors", "rx_dropped", "tx_bytes", "tx_errors", "tx_dropped")]


def container_metrics(
    feed: DataFrame,
    names: Sequence[str] = fd.MONITORED_CONTAINERS,
    interface: str = "eth0",
    extra: bool = False,
) -> DataFrame:
    """Samples of listed containers with an ``interface`` (eth0) entry: name,
    machine, payload time, total CPU, memory and the interface's six counters.
    With ``extra`` the gauges and counters used by alarms ride along."""
    cols = fd.METRIC_COLUMNS + (METRIC_EXTRA if extra else [])
    return fd.written(fd.decode_route(feed, "metrics", names, interface), cols)


def stored_routes(feed: DataFrame, *routes: str) -> dict[str, DataFrame]:
    """The decoded records of each of ``routes`` (columns as in ``feed.decode_route``), read from
    the bus once and stored, for jobs that combine several kinds of records."""
    stored = materialize(fd.decode_routes(feed, routes), "bus-records", by="route")
    return {name: stored.where(F.col("route") == name).select(*fd.RECORD_KEY, "route", name + ".*") for name in routes}


def metric_records(feed: DataFrame, names=fd.MONITORED_CONTAINERS, interface: str = "eth0") -> DataFrame:
    """Every distinct container-metrics record with its outcome and all typed
    columns, for jobs whose filters differ from the ingest rules."""
    return fd.decode_route(feed, "metrics", names, interface)


def json_objects(decoded: DataFrame) -> DataFrame:
    """Decoded records whose value is a JSON object."""
    return decoded.where(F.coalesce(F.col("reason"), F.lit("")) != "not_object")


def filter_inventory(decoded_metrics: DataFrame, names=fd.MONITORED_CONTAINERS) -> DataFrame:
    """Samples whose container name exactly equals a monitored name."""
    return json_objects(decoded_metrics).where(F.col("container_name").isin(list(names)))


def match_inventory(decoded_metrics: DataFrame, entries=fd.LEGACY_INVENTORY) -> DataFrame:
    """The legacy name test: one row per (sample, inventory entry) where the
    entry contains the sample's container name as a substring, so 'ud' gives
    udm and udr and an empty name gives every entry."""
    listed = F.array(*[F.lit(e) for e in entries])
    hits = F.filter(listed, lambda e: F.instr(e, F.col("container_name")) > 0)
    return json_objects(decoded_metrics).where(F.col("container_name").isNotNull()).select(
        *fd.RECORD_KEY, "container_name", F.explode(hits).alias("entry")
    )


def pick_interface(decoded_metrics: DataFrame, interface: str = "eth0") -> DataFrame:
    """The first network interface named ``interface`` and its six counters;
    samples without one give no row."""
    return json_objects(decoded_metrics).where(F.col("x_iface_pos") > 0).select(
        *fd.RECORD_KEY,
        F.lit(interface).alias("interface"),
        (F.col("x_iface_pos") - 1).cast("int").alias("position"),
        "rx_bytes", "rx_errors", "rx_dropped", "tx_bytes", "tx_errors", "tx_dropped",
    )


NODE_METRIC_COLUMNS = [
    ("x_cpu_user", "cpu_user"), ("x_cpu_system", "cpu_system"), ("mem_usage", "memory"),
    ("x_net_rx_bytes", "network_rx_bytes"), ("x_net_tx_bytes", "network_tx_bytes"),
    ("x_net_rx_dropped", "network_rx_dropped"), ("x_net_tx_dropped", "network_tx_dropped"),
    ("x_net_rx_errors", "network_rx_errors"), ("x_net_tx_errors", "network_tx_errors"),
]


def node_metrics(decoded_metrics: DataFrame, names=fd.MONITORED_CONTAINERS) -> DataFrame:
    """Listed containers' samples flattened to user and system CPU, memory and
    the six top-level network counters; no interface or memory requirement."""
    return filter_inventory(decoded_metrics, names).select(
        *fd.RECORD_KEY, "timestamp", F.col("container_name").alias("node"),
        *[F.col(src).alias(dst) for src, dst in NODE_METRIC_COLUMNS],
    )


def sessions(feed: DataFrame, extra: bool = False) -> DataFrame:
    """Subscriber sessions: time, IMSI, service, response code and time."""
    cols = fd.SESSION_COLUMNS + (["bus_ts", "x_payload_ts"] if extra else [])
    return fd.written(fd.decode_route(feed, "sessions"), cols)


def nf_logs(feed: DataFrame) -> DataFrame:
    """Network-function container log records, timed by bus arrival."""
    return fd.written(fd.decode_route(feed, "logs"), fd.LOG_COLUMNS)


def syslog_messages(feed: DataFrame) -> DataFrame:
    """Host syslog messages relayed on the bus, timed by bus arrival."""
    return fd.written(fd.decode_route(feed, "syslog"), fd.SYSLOG_COLUMNS)


def port_applications(app_ports: DataFrame) -> DataFrame:
    """One application per (protocol, server_port); repeated rule rows collapse."""
    return app_ports.groupBy("protocol", "server_port").agg(F.min("application").alias("application"))


def with_application(flows: DataFrame, app_ports: DataFrame) -> DataFrame:
    """Name each flow's application from (protocol, server_port), else 'unknown'."""
    apps = port_applications(app_ports)
    joined = flows.join(apps, on=["protocol", "server_port"], how="left")
    return joined.withColumn("application", F.coalesce(F.col("application"), F.lit("unknown")))


def flow_records(feed: DataFrame, app_ports: DataFrame) -> DataFrame:
    """IP flows with client and server sides, application and throughput."""
    decoded = fd.written(fd.decode_route(feed, "flows"), [c for c in fd.FLOW_COLUMNS if c != "application"])
    return with_application(decoded, app_ports).select(*fd.FLOW_COLUMNS)


def gtp_records(feed: DataFrame) -> DataFrame:
    """GTPv2 tunnel signalling records with fourteen typed fields."""
    return fd.written(fd.decode_route(feed, "gtp"), fd.GTP_COLUMNS)


def quarantine(feed: DataFrame) -> DataFrame:
    """Every distinct routed record its decoder rejects, with the raw value and
    the reason, so that nothing is lost silently."""
    return (
        fd.rejected_records(feed)
        .select(*fd.RECORD_KEY, "route", F.col("bus_ts").alias("timestamp"), "reason",
                F.col("rejected_value").alias("value"))
    )


def route_accounting(outcomes: DataFrame) -> DataFrame:
    """Per route: records, written, rejected and dropped, from outcome rows."""
    return outcomes.groupBy("route").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("outcome") == "written").alias("written"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        F.count_if(F.col("outcome") == "dropped").alias("dropped"),
    )


def all_routes(spark) -> DataFrame:
    """Short and full names of the six decoders' routes and of 'none'."""
    return spark.createDataFrame([*fd.ROUTES, (fd.NO_ROUTE, fd.NO_ROUTE)], "route string, topic string")


def complete_accounting(spark, counts: DataFrame) -> DataFrame:
    """Accounting with a row for every route under its full name, zero counts included."""
    names = all_routes(spark)
    joined = names.join(counts, on="route", how="left")
    return joined.select(
        F.col("topic").alias("route"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("records", "written", "rejected", "dropped")],
    )
