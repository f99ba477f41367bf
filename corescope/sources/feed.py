"""The message bus as a table, and the decoders of its six record kinds.

A bus record is ``(topic, partition, offset, timestamp, key, value)``; the
value is JSON text and ``timestamp`` is the broker's arrival time. A record
is identified by ``(topic, partition, offset)``; replays repeat it with
identical columns.

Routing sends each record to the first route whose name its topic contains
(case-sensitive), so ``container-metrics-retry`` is a metrics record and
``debug-echo`` goes nowhere.

Each decoder parses the value once, map-side, into a narrow typed struct and
gives every record an ``outcome``: ``written`` (it belongs in the route's
table), ``rejected`` (with a ``reason``: ``not_object`` or
``invalid_field``) or ``dropped`` (filtered by design, e.g. an unlisted
container). Parsing happens before the shuffle that removes replays, so the
shuffle moves typed columns instead of whole JSON documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corescope.functions.jsoncols import as_text, has_bad_field, is_text, not_json_object, parse_json_payload
from corescope.functions.timecols import epoch_seconds_to_ts, parse_rfc3339

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
RECORD_KEY = ["topic", "partition", "offset"]

# Route short names and the topic text that selects them, in priority order.
ROUTES = (
    ("metrics", "container-metrics"),
    ("sessions", "ue-sessions"),
    ("logs", "nf-logs"),
    ("syslog", "syslog-messages"),
    ("flows", "ip-flows"),
    ("gtp", "gtp-records"),
)
NO_ROUTE = "none"

# Containers watched by the metrics jobs (exact, case-sensitive names).
MONITORED_CONTAINERS = (
    "upf", "webserver", "mongodb", "nrf", "amf", "ausf",
    "nssf", "pcf", "smf", "udm", "udr", "ueransim",
)
# The older inventory whose entries are tested by substring.
LEGACY_INVENTORY = (
    "webserver", "mongodb", "nrf", "amf", "ausf", "nssf",
    "pcf", "smf", "udm", "udr", "ueransim",
)


# --------------------------------------------------------------------------
# Reading and routing
# --------------------------------------------------------------------------

def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The stored bus as a batch DataFrame with the envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored bus as a stream; a folder of Parquet files or a single file."""
    return read_files_stream(spark, path, ENVELOPE_SCHEMA, max_files_per_trigger)


def read_files_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a stream; a folder of Parquet files or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def route_column(routes: Sequence[tuple[str, str]] = ROUTES) -> Column:
    """Short name of the first route whose text the topic contains, else NULL."""
    expr = None
    for name, text in routes:
        cond = F.col("topic").contains(text)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def route_predicate(route: str, routes: Sequence[tuple[str, str]] = ROUTES) -> Column:
    """Filter for records whose first matching route is ``route``.

    Built from plain ``contains`` tests so Parquet scans can push it down."""
    cond = F.lit(True)
    for name, text in routes:
        hit = F.col("topic").contains(text)
        if name == route:
            return cond & hit
        cond = cond & ~hit
    raise ValueError(f"unknown route {route!r}")


def route_topics(feed: DataFrame, routes: Sequence[tuple[str, str]] = ROUTES) -> DataFrame:
    """Tag each distinct record with its route; records of no route are dropped.

    The value is not looked at, so broken and null values are routed too."""
    return (
        feed.select(*RECORD_KEY, route_column(routes).alias("route"))
        .where(F.col("route").isNotNull())
        .dropDuplicates(RECORD_KEY)
    )


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): replays removed.

    Whole records are sorted for this. The number of partitions is stated, so Spark does not merge
    them by their compressed size, which is a small part of what the sort holds in memory."""
    parts = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return feed.repartition(parts, *RECORD_KEY).dropDuplicates(RECORD_KEY)


# --------------------------------------------------------------------------
# Payload schemas
# --------------------------------------------------------------------------

_COUNTERS = ["rx_bytes", "rx_errors", "rx_dropped", "tx_bytes", "tx_errors", "tx_dropped"]


def _longs(names):
    return [T.StructField(n, T.LongType()) for n in names]


METRIC_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("machine_name", T.StringType()),
        T.StructField("container_Name", T.StringType()),
        T.StructField(
            "container_stats",
            T.StructType(
                [
                    T.StructField(
                        "cpu",
                        T.StructType(
                            [
                                T.StructField("usage", T.StructType(_longs(["total", "user", "system"]))),
                                T.StructField("cfs", T.StructType(_longs(["throttled_time"]))),
                                T.StructField("load_average", T.LongType()),
                            ]
                        ),
                    ),
                    T.StructField("memory", T.StructType(_longs(["usage", "failcnt"]))),
                    T.StructField(
                        "network",
                        T.StructType(
                            _longs(_COUNTERS)
                            + [
                                T.StructField(
                                    "interfaces",
                                    T.ArrayType(T.StructType([T.StructField("name", T.StringType())] + _longs(_COUNTERS))),
                                )
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("imsi", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("response_code", T.LongType()),
        T.StructField("response_time", T.DoubleType()),
    ]
)

# Fields that must be text are parsed as VARIANT: a text column would take numbers as well.
LOG_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("container_id", "container_name", "source")] + [T.StructField("log", T.VariantType())]
)

SYSLOG_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("host", "ident", "message")])

# NetFlow v9 field types (RFC 3954) carried as JSON keys, and our column names.
FLOW_FIELDS = (
    ("8", "src_ip", T.VariantType()),
    ("12", "dst_ip", T.VariantType()),
    ("7", "src_port", T.IntegerType()),
    ("11", "dst_port", T.IntegerType()),
    ("1", "bytes", T.LongType()),
    ("2", "packets", T.LongType()),
    ("22", "first_seen", T.LongType()),
    ("21", "last_seen", T.LongType()),
    ("4", "protocol", T.IntegerType()),
)
FLOW_REQUIRED = ("8", "12", "7", "11", "1", "22", "21", "4")
FLOW_SCHEMA = T.StructType([T.StructField(k, t) for k, _, t in FLOW_FIELDS])

# GTPv2 keys (without the GTPV2_ prefix), our column names and types.
GTP_FIELDS = (
    ("REQ_MSG_TYPE", "req_msg_type", T.IntegerType()),
    ("RSP_MSG_TYPE", "rsp_msg_type", T.IntegerType()),
    ("C2S_S1U_GTPU_TEID", "c2s_teid", T.StringType()),
    ("C2S_S1U_GTPU_IP", "c2s_ip", T.StringType()),
    ("S2C_S1U_GTPU_TEID", "s2c_teid", T.StringType()),
    ("S2C_S1U_GTPU_IP", "s2c_ip", T.StringType()),
    ("END_USER_IMSI", "imsi", T.StringType()),
    ("END_USER_MSISDN", "msisdn", T.StringType()),
    ("APN_NAME", "apn", T.StringType()),
    ("ULI_MCC", "mcc", T.StringType()),
    ("ULI_MNC", "mnc", T.StringType()),
    ("ULI_CELL_TAC", "tac", T.IntegerType()),
    ("ULI_CELL_ID", "cell_id", T.LongType()),
    ("RESPONSE_CAUSE", "cause", T.IntegerType()),
)
GTP_SCHEMA = T.StructType([T.StructField("GTPV2_" + k, t) for k, _, t in GTP_FIELDS])

PAYLOAD_SCHEMAS = {
    "metrics": METRIC_SCHEMA,
    "sessions": SESSION_SCHEMA,
    "logs": LOG_SCHEMA,
    "syslog": SYSLOG_SCHEMA,
    "flows": FLOW_SCHEMA,
    "gtp": GTP_SCHEMA,
}


# --------------------------------------------------------------------------
# Outcome rules per route: (reason for rejection or NULL, dropped-by-design)
# --------------------------------------------------------------------------

def _metric_rules(p: Column, value: Column, names: Sequence[str], interface: str):
    ts = parse_rfc3339(p["timestamp"])
    reason = (
        F.when(not_json_object(value, p), F.lit("not_object"))
        .when(ts.isNull() | p["container_stats"]["memory"].isNull(), F.lit("invalid_field"))
    )
    name = p["container_Name"]
    dropped = name.isNull() | ~name.isin(list(names)) | (F.coalesce(_iface_pos(p, interface), F.lit(0)) == 0)
    return reason, dropped


def _iface_pos(p: Column, interface: str) -> Column:
    """1-based position of the first interface whose name equals ``interface``; 0 if none."""
    ifaces = p["container_stats"]["network"]["interfaces"]
    return F.array_position(F.transform(ifaces, lambda x: x["name"]), interface).cast("int")


def _session_rules(p: Column, value: Column):
    reason = F.when(not_json_object(value, p), F.lit("not_object")).when(has_bad_field(p), F.lit("invalid_field"))
    return reason, F.lit(False)


def _log_rules(p: Column, value: Column):
    reason = F.when(not_json_object(value, p), F.lit("not_object")).when(
        ~is_text(p["log"]), F.lit("invalid_field")
    )
    return reason, F.lit(False)


def _object_rules(p: Column, value: Column):
    return F.when(not_json_object(value, p), F.lit("not_object")), F.lit(False)


def _flow_rules(p: Column, value: Column):
    missing = ~is_text(p["8"]) | ~is_text(p["12"])
    for k in FLOW_REQUIRED:
        missing |= p[k].isNull()
    reason = F.when(not_json_object(value, p), F.lit("not_object")).when(missing, F.lit("invalid_field"))
    return reason, F.lit(False)


def outcome_columns(route: str, p: Column, value: Column, names=MONITORED_CONTAINERS, interface="eth0"):
    """(outcome, reason) columns of a parsed record of ``route``."""
    if route == "metrics":
        reason, dropped = _metric_rules(p, value, names, interface)
    elif route == "sessions":
        reason, dropped = _session_rules(p, value)
    elif route == "logs":
        reason, dropped = _log_rules(p, value)
    elif route in ("syslog", "gtp"):
        reason, dropped = _object_rules(p, value)
    elif route == "flows":
        reason, dropped = _flow_rules(p, value)
    else:
        raise ValueError(route)
    outcome = F.when(reason.isNotNull(), F.lit("rejected")).when(dropped, F.lit("dropped")).otherwise(F.lit("written"))
    return outcome, reason


# --------------------------------------------------------------------------
# Typed columns per route
# --------------------------------------------------------------------------

def metric_columns(p: Column, interface: str = "eth0") -> list[Column]:
    """Published columns of a container-metrics sample plus the extra gauges and
    counters the alarm and health jobs read (prefixed ``x_``)."""
    stats = p["container_stats"]
    cpu, mem, net = stats["cpu"], stats["memory"], stats["network"]
    pos = _iface_pos(p, interface)
    eth = F.when(pos > 0, F.element_at(net["interfaces"], F.greatest(pos, F.lit(1))))
    cols = [
        p["machine_name"].alias("machine_name"),
        p["container_Name"].alias("container_name"),
        parse_rfc3339(p["timestamp"]).alias("timestamp"),
        cpu["usage"]["total"].alias("cpu_usage"),
        mem["usage"].alias("mem_usage"),
    ]
    cols += [eth[c].alias(c) for c in _COUNTERS]
    cols += [
        cpu["load_average"].alias("x_load_average"),
        cpu["cfs"]["throttled_time"].alias("x_throttled_time"),
        mem["failcnt"].alias("x_mem_failcnt"),
        pos.alias("x_iface_pos"),
        cpu["usage"]["user"].alias("x_cpu_user"),
        cpu["usage"]["system"].alias("x_cpu_system"),
    ]
    cols += [net[c].alias("x_net_" + c) for c in _COUNTERS]
    return cols


def session_columns(p: Column, bus_ts: Column) -> list[Column]:
    return [
        F.coalesce(epoch_seconds_to_ts(p["timestamp"]), bus_ts).alias("timestamp"),
        p["imsi"].alias("imsi"),
        p["service"].alias("service"),
        p["response_code"].alias("code"),
        p["response_time"].alias("time"),
        epoch_seconds_to_ts(p["timestamp"]).alias("x_payload_ts"),
    ]


def log_columns(p: Column, bus_ts: Column) -> list[Column]:
    return [
        bus_ts.alias("timestamp"),
        p["container_id"].alias("container_id"),
        F.regexp_replace(p["container_name"], "^/", "").alias("container_name"),
        p["source"].alias("source"),
        as_text(p["log"]).alias("log"),
    ]


def syslog_columns(p: Column, bus_ts: Column) -> list[Column]:
    return [
        bus_ts.alias("timestamp"),
        p["host"].alias("host"),
        p["ident"].alias("program"),
        p["message"].alias("message"),
    ]


def flow_columns(p: Column) -> list[Column]:
    """Named flow fields, oriented client/server: the server is the side with
    the lower port, the destination on a tie."""
    src_is_server = p["7"] < p["11"]
    source, destination = as_text(p["8"]), as_text(p["12"])
    secs = F.greatest(p["21"] - p["22"], F.lit(1))
    return [
        F.timestamp_seconds(p["22"]).alias("first_seen"),
        F.timestamp_seconds(p["21"]).alias("last_seen"),
        F.when(src_is_server, destination).otherwise(source).alias("client_ip"),
        F.when(src_is_server, p["11"]).otherwise(p["7"]).alias("client_port"),
        F.when(src_is_server, source).otherwise(destination).alias("server_ip"),
        F.when(src_is_server, p["7"]).otherwise(p["11"]).alias("server_port"),
        p["4"].alias("protocol"),
        p["1"].alias("bytes"),
        p["2"].alias("packets"),
        src_is_server.alias("downlink"),
        (F.lit(8.0) * p["1"] / secs).alias("throughput_bps"),
    ]


def gtp_columns(p: Column, bus_ts: Column) -> list[Column]:
    return [bus_ts.alias("timestamp")] + [p["GTPV2_" + k].alias(c) for k, c, _ in GTP_FIELDS]


def typed_columns(route: str, p: Column, bus_ts: Column, interface: str = "eth0") -> list[Column]:
    if route == "metrics":
        return metric_columns(p, interface)
    if route == "sessions":
        return session_columns(p, bus_ts)
    if route == "logs":
        return log_columns(p, bus_ts)
    if route == "syslog":
        return syslog_columns(p, bus_ts)
    if route == "flows":
        return flow_columns(p)
    if route == "gtp":
        return gtp_columns(p, bus_ts)
    raise ValueError(route)


# --------------------------------------------------------------------------
# Decoding
# --------------------------------------------------------------------------

def decode_route(
    feed: DataFrame,
    route: str,
    names: Sequence[str] = MONITORED_CONTAINERS,
    interface: str = "eth0",
    dedup: bool = True,
) -> DataFrame:
    """Decode the records of one route.

    Columns: topic, partition, offset, bus_ts, route, outcome, reason,
    value_if_rejected, then the route's typed columns. With ``dedup`` the
    result has one row per (topic, partition, offset)."""
    parsed = feed.where(route_predicate(route)).select(
        *RECORD_KEY,
        F.col("timestamp").alias("bus_ts"),
        F.col("value"),
        parse_json_payload(F.col("value"), PAYLOAD_SCHEMAS[route]).alias("_p"),
    )
    p = F.col("_p")
    outcome, reason = outcome_columns(route, p, F.col("value"), names, interface)
    decoded = parsed.select(
        *RECORD_KEY,
        "bus_ts",
        F.lit(route).alias("route"),
        outcome.alias("outcome"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("value")).alias("rejected_value"),
        *typed_columns(route, p, F.col("bus_ts"), interface),
    )
    return distinct_records(decoded) if dedup else decoded


def decode_routes(feed: DataFrame, routes: Sequence[str], names=MONITORED_CONTAINERS, interface: str = "eth0") -> DataFrame:
    """Decode the records of several routes in one pass over the bus.

    One row per (topic, partition, offset) with its ``route``; the column named
    after the route holds the other columns of ``decode_route``, and those of
    the other routes are NULL. Each record parses only its own route's schema."""
    staged = feed.select(*RECORD_KEY, "timestamp", "value", route_column().alias("route")).where(F.col("route").isin(list(routes)))
    staged = staged.select("*", *[
        F.when(F.col("route") == name, parse_json_payload(F.col("value"), PAYLOAD_SCHEMAS[name])).alias("_p_" + name) for name in routes
    ])

    def decoded(name: str) -> Column:
        p = F.col("_p_" + name)
        outcome, reason = outcome_columns(name, p, F.col("value"), names, interface)
        return F.struct(
            F.col("timestamp").alias("bus_ts"), outcome.alias("outcome"), reason.alias("reason"),
            F.when(reason.isNotNull(), F.col("value")).alias("rejected_value"), *typed_columns(name, p, F.col("timestamp"), interface),
        )

    return distinct_records(staged.select(
        *RECORD_KEY, "route", *[F.when(F.col("route") == name, decoded(name)).alias(name) for name in routes]
    ))


def written(decoded: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows a decoder writes to its table, with the given columns."""
    return decoded.where(F.col("outcome") == "written").select(*columns)


def record_outcomes(feed: DataFrame, names=MONITORED_CONTAINERS, interface="eth0") -> DataFrame:
    """Route and outcome of every record, replays included, in one pass over the bus.

    Each record parses only its own route's schema (conditional evaluation).
    Columns: topic, partition, offset, bus_ts, route, outcome, reason,
    rejected_value."""
    route = route_column()
    staged = feed.select(
        *RECORD_KEY,
        F.col("timestamp").alias("bus_ts"),
        F.col("value"),
        F.coalesce(route, F.lit(NO_ROUTE)).alias("route"),
        *[
            F.when(route == F.lit(name), parse_json_payload(F.col("value"), PAYLOAD_SCHEMAS[name])).alias("_p_" + name)
            for name, _ in ROUTES
        ],
    )
    outcome = F.lit("dropped")
    reason = F.lit(None).cast("string")
    for name, _ in reversed(ROUTES):
        o, r = outcome_columns(name, F.col("_p_" + name), F.col("value"), names, interface)
        is_route = F.col("route") == F.lit(name)
        outcome = F.when(is_route, o).otherwise(outcome)
        reason = F.when(is_route, r).otherwise(reason)
    return staged.select(
        *RECORD_KEY,
        "bus_ts",
        "route",
        outcome.alias("outcome"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("value")).alias("rejected_value"),
    )


def route_outcomes(feed: DataFrame, names=MONITORED_CONTAINERS, interface="eth0") -> DataFrame:
    """``record_outcomes`` of every distinct record; only narrow columns reach the
    shuffle that removes replays."""
    return record_outcomes(feed, names, interface).dropDuplicates(RECORD_KEY)


def rejected_records(feed: DataFrame) -> DataFrame:
    """The distinct records that their decoder rejects, with the columns of ``record_outcomes``.

    Rejects are picked before replays are removed, so only they are shuffled. The
    outcome passes through ``inline``, which a filter cannot cross: otherwise the
    filter would parse every value a second time."""
    outcomes = record_outcomes(feed)
    once = outcomes.select(F.inline(F.array(F.struct(*outcomes.columns))))
    return once.where(F.col("outcome") == "rejected").dropDuplicates(RECORD_KEY)


# --------------------------------------------------------------------------
# Published column lists of the typed tables
# --------------------------------------------------------------------------

METRIC_COLUMNS = [
    "topic", "partition", "offset", "machine_name", "container_name", "timestamp",
    "cpu_usage", "mem_usage", "rx_bytes", "rx_errors", "rx_dropped", "tx_bytes", "tx_errors", "tx_dropped",
]
SESSION_COLUMNS = ["topic", "partition", "offset", "timestamp", "imsi", "service", "code", "time"]
LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "container_id", "container_name", "source", "log"]
SYSLOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "host", "program", "message"]
FLOW_COLUMNS = [
    "topic", "partition", "offset", "first_seen", "last_seen", "client_ip", "client_port", "server_ip",
    "server_port", "protocol", "application", "bytes", "packets", "downlink", "throughput_bps",
]
GTP_COLUMNS = ["topic", "partition", "offset", "timestamp"] + [c for _, c, _ in GTP_FIELDS]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "route", "timestamp", "reason", "value"]
