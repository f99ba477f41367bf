"""Continuous jobs run over the stored bus as a stream.

Each job reads ``telemetry_feed`` with Structured Streaming, processes all
available input (``availableNow``) into tables under a fresh folder of the
shared checkpoint folder, and returns the resulting table as a DataFrame.
On a live bus the same builders run with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corescope.functions.text import message_signature
from corescope.operators import faults, logs, sessions, timeseries
from corescope.operators.models import TrainedModel
from corescope.plans import training
from corescope.sources import bus
from corescope.sources import feed as fd
from corescope.sources.tables import exists, load_table, scratch_dir, table_path
from corescope.streaming import ingest, stateful, windows
from corescope.streaming.sinks import latest_per_key, read_table, run_to_completion, run_to_end, start_append

ROUTE_OF_JOB = {
    "container_metrics_ingest": "metrics",
    "session_ingest": "sessions",
    "nf_log_ingest": "logs",
    "syslog_message_ingest": "syslog",
    "flow_record_ingest": "flows",
    "gtp_record_ingest": "gtp",
}


#: Gauges and counters that alarms need besides the stored columns.
ALARM_EXTRA = ("x_load_average", "x_throttled_time", "x_mem_failcnt")
FAULT_SCHEMA = "ts timestamp, node string, source string, kind string, severity int, signature string, detail string"


def _feed_path(base):
    return table_path(base, "telemetry_feed")


def _route_job(spark: SparkSession, base: str, route: str, extra: tuple[str, ...] = ()) -> tuple[str, str]:
    work = scratch_dir(spark, f"ingest-{route}")
    table, quarantine = work + "/table", work + "/quarantine"
    app_ports = load_table(spark, base, "app_ports") if route == "flows" else None
    ingest.run_route_ingest(spark, _feed_path(base), route, table, quarantine, work + "/checkpoint", app_ports, extra=extra)
    return table, quarantine


def _route_table(spark, base, route) -> DataFrame:
    table, _ = _route_job(spark, base, route)
    empty = spark.createDataFrame([], fd.decode_route(fd.read_feed(spark, _feed_path(base)).limit(0), route).schema)
    cols = ingest.ROUTE_COLUMNS[route]
    t = read_table(spark, table, None) if exists(spark, table) else empty
    return t.select(*cols)


def container_metrics_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Continuous container-metrics ingest; returns the metrics table."""
    return _route_table(spark, base, "metrics")


def session_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Continuous session ingest; returns the sessions table."""
    return _route_table(spark, base, "sessions")


def nf_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Continuous NF log ingest; returns the log table."""
    return _route_table(spark, base, "logs")


def syslog_message_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Continuous syslog ingest; returns the syslog table."""
    return _route_table(spark, base, "syslog")


def flow_record_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Continuous flow ingest; returns the flow table."""
    return _route_table(spark, base, "flows")


def gtp_record_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Continuous tunnel-record ingest; returns the tunnel table."""
    return _route_table(spark, base, "gtp")


def _fanout(spark, base, routes=tuple(name for name, _ in fd.ROUTES)):
    work = scratch_dir(spark, "fanout")
    tables = {route: f"{work}/{route}" for route in routes}
    q = ingest.start_fanout_ingest(
        spark, _feed_path(base), tables, work + "/quarantine", work + "/accounting", work + "/checkpoint",
        load_table(spark, base, "app_ports"),
    )
    run_to_completion(q)
    return work, tables


def feed_fanout_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The fan-out entry point; returns per-route accounting over all batches."""
    work, _ = _fanout(spark, base)
    acc = read_table(spark, work + "/accounting", "route string, records bigint, written bigint, rejected bigint, dropped bigint")
    summed = acc.groupBy("route").agg(*[F.sum(c).alias(c) for c in ("records", "written", "rejected", "dropped")])
    return bus.complete_accounting(spark, summed)


NODE_LINE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, node string, cpu_user bigint, "
    "cpu_system bigint, memory bigint, network_rx_bytes bigint, network_tx_bytes bigint, network_rx_dropped bigint, "
    "network_tx_dropped bigint, network_rx_errors bigint, network_tx_errors bigint"
)


def node_metrics_text_export(spark: SparkSession, base: str) -> DataFrame:
    """Flattened samples written as JSON lines; returns the lines decoded."""
    work = scratch_dir(spark, "node-metrics")
    run_to_completion(ingest.start_text_export(spark, _feed_path(base), work + "/lines", work + "/checkpoint"))
    lines = spark.read.text(work + "/lines")
    return lines.select(F.from_json("value", NODE_LINE_SCHEMA, ingest.JSON_LINE_OPTIONS).alias("r")).select("r.*")


def _table_stream(spark, path):
    schema = spark.read.parquet(path).drop("day", "batch_id").schema
    return windows.read_table_stream(spark, path, schema)


def tumbling_window_metrics(spark: SparkSession, base: str, size: str = "10 seconds") -> DataFrame:
    """Ten-second windows over the ingested metrics stream."""
    table, _ = _route_job(spark, base, "metrics")
    work = scratch_dir(spark, "tumbling")
    agg = windows.tumbling_window_metrics(_table_stream(spark, table), size)
    run_to_completion(windows.start_window_job(agg, work + "/table", work + "/checkpoint"))
    out = read_table(spark, work + "/table", None).drop("day")
    return latest_per_key(out, ["machine_name", "container_name", "window_start"])


def stream_session_qoe(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute service quality over the ingested session stream."""
    table, _ = _route_job(spark, base, "sessions")
    work = scratch_dir(spark, "session-qoe")
    sla = sessions.session_sla(_table_stream(spark, table), load_table(spark, base, "service_levels"))
    run_to_completion(windows.start_window_job(windows.session_qoe_windows(sla), work + "/table", work + "/checkpoint"))
    out = read_table(spark, work + "/table", None).drop("day")
    return latest_per_key(out, ["service", "window_start"])


def stream_dedup_feed(spark: SparkSession, base: str) -> DataFrame:
    """The bus with replays dropped on the stream."""
    work = scratch_dir(spark, "dedup")
    run_to_completion(ingest.start_stream_dedup(spark, _feed_path(base), work + "/out", work + "/checkpoint"))
    return spark.read.parquet(work + "/out").drop("day", "batch_id")


def stream_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Live samples paired with live syslog from the same machine and window."""
    _, tables = _fanout(spark, base, ("metrics", "syslog"))
    j = windows.stream_correlation(_table_stream(spark, tables["metrics"]), _table_stream(spark, tables["syslog"]))
    out = scratch_dir(spark, "correlation")
    q = (j.writeStream.format("parquet").option("path", out + "/pairs").option("checkpointLocation", out + "/checkpoint")
         .trigger(availableNow=True).start())
    run_to_completion(q)
    return spark.read.parquet(out + "/pairs")


# ------------------------------------------- jobs whose results wait for the watermark

def _metric_stream(spark, base):
    """Ingested samples with the gauges and counters that alarms need."""
    table, _ = _route_job(spark, base, "metrics", ALARM_EXTRA)
    return _table_stream(spark, table)


def _alarm_rows(samples: DataFrame, rules: DataFrame, hold_seconds: float) -> DataFrame:
    """Alarm transitions of a stream of samples."""
    limits = {r["metric"]: r["max_value"] for r in rules.collect()}
    proc = type("Rules", (stateful.AlarmProcessor,), {"rules": limits, "hold_us": int(hold_seconds * 1e6)})
    return stateful.keyed_ordered(
        samples, ["machine_name", "container_name"], "timestamp", ["partition", "offset"],
        ["x_load_average", "mem_usage", "cpu_usage", "rx_errors", "tx_errors", "rx_dropped", "x_throttled_time", "x_mem_failcnt"],
        proc, "metric string, ts_us bigint, transition string, value double",
    ).withColumn("ts", F.timestamp_micros("ts_us")).drop("ts_us")


def stream_alarms(spark: SparkSession, base: str, hold_seconds: float = 60, lateness: str = "2 hours") -> DataFrame:
    """Live alarms: rates, thresholds and damping per container, in event order."""
    rules = load_table(spark, base, "alarm_rules")
    out = run_to_end(
        spark, _metric_stream(spark, base), "timestamp", lateness, lambda samples: _alarm_rows(samples, rules, hold_seconds), scratch_dir(spark, "stream-alarms")
    )
    return out.select("machine_name", "container_name", "metric", "ts", "transition", "value")


def update_fault_log(
    spark: SparkSession, base: str, work: str, complete: bool = True, hold_seconds: float = 60, lateness: str = "2 hours", service_node: str = "upf"
) -> DataFrame:
    """Bring the fault log kept under ``work`` up to date with the bus and the syslog relays.

    Four streams feed it: alarms, sessions, logs and syslog. Each has a checkpoint and batch numbers of its own, so
    any of them may stop and go on without losing or repeating a fault. The bus is read once for three of them.
    Alarms wait until the lateness allowance has passed, or until the input is ``complete``."""
    tables = {route: f"{work}/{route}" for route in ("metrics", "sessions", "logs")}
    run_to_completion(ingest.start_fanout_ingest(
        spark, _feed_path(base), tables, work + "/quarantine", work + "/accounting", work + "/checkpoint", extra={"metrics": ALARM_EXTRA},
    ))
    faults_of = {
        "sessions": lambda rows: faults.service_faults(sessions.session_sla(rows, load_table(spark, base, "service_levels")), service_node),
        "logs": lambda rows: faults.application_faults(logs.parse_nf_logs(rows)),
        "syslog": lambda rows: faults.system_faults(logs.parse_syslog_lines(rows)),
    }
    streams = {route: _table_stream(spark, tables[route]) for route in ("sessions", "logs") if exists(spark, tables[route])}
    lines = table_path(base, "syslog_lines")
    streams["syslog"] = fd.read_files_stream(spark, lines, spark.read.parquet(lines).schema)
    for name, rows in streams.items():
        run_to_completion(start_append(faults_of[name](rows), f"{work}/faults/stream={name}", f"{work}/{name}-checkpoint", "ts"))
    found = read_table(spark, work + "/faults", FAULT_SCHEMA).select(*faults.FAULT_COLUMNS)
    if not exists(spark, tables["metrics"]):
        return found
    rules = load_table(spark, base, "alarm_rules")
    alarms = run_to_end(
        spark, _table_stream(spark, tables["metrics"]), "timestamp", lateness,
        lambda samples: faults.threshold_faults(_alarm_rows(samples, rules, hold_seconds), rules), work + "/alarms", complete,
    )
    return found.unionByName(alarms)


def stream_fault_log(spark: SparkSession, base: str) -> DataFrame:
    """The fault log built continuously from the live streams."""
    return update_fault_log(spark, base, scratch_dir(spark, "fault-log"))


def stream_anomaly_scores(spark: SparkSession, base: str, lookback: int = 60, z: float = 3.0, lateness: str = "2 hours") -> DataFrame:
    """Live CPU samples scored against their container's recent history."""
    proc = type("Scores", (stateful.AnomalyProcessor,), {"lookback": lookback, "z": z})

    def job(samples: DataFrame) -> DataFrame:
        return stateful.keyed_ordered(
            samples, ["machine_name", "container_name"], "timestamp", ["partition", "offset"], ["topic", "cpu_usage"], proc,
            "topic string, partition int, offset bigint, ts_us bigint, value double, score double, flagged boolean",
        )

    out = run_to_end(spark, _metric_stream(spark, base), "timestamp", lateness, job, scratch_dir(spark, "stream-anomaly"))
    return out.select("topic", "partition", "offset", "machine_name", "container_name",
                      F.timestamp_micros("ts_us").alias("timestamp"), "value", "score", "flagged")


def live_degradation_scores(spark: SparkSession, base: str, lateness: str = "2 hours", at_least: float = 0.5) -> DataFrame:
    """Every live container minute scored with the saved model, which is loaded and never fitted again."""
    model = TrainedModel.load(spark, training.saved_linear_model(spark, base))

    def job(samples: DataFrame) -> DataFrame:
        minutes = stateful.keyed_ordered(
            samples, ["machine_name", "container_name"], "timestamp", ["partition", "offset"], ["cpu_usage", "mem_usage", "rx_bytes", "rx_errors"],
            stateful.MinuteProcessor, "window_start bigint, cpu_cores double, mem_mb double, rx_mbps double, rx_errors bigint",
        )
        return model.score(timeseries.live_examples(minutes), keep=("machine", "container", "window_start"))

    out = run_to_end(spark, _metric_stream(spark, base), "timestamp", lateness, job, scratch_dir(spark, "live-degradation"))
    return out.withColumn("flagged", F.col("probability") >= at_least)


def stream_incidents(spark: SparkSession, base: str, gap_seconds: float = 600, at_most: int = 3, lateness: str = "2 hours") -> DataFrame:
    """Application error incidents grouped live by quiet gaps."""
    table, _ = _route_job(spark, base, "logs")
    parsed = logs.with_severity(logs.parse_nf_logs(_table_stream(spark, table)))
    errors = parsed.where((F.col("severity") <= at_most) & F.col("log_time").isNotNull()).select(
        F.col("container_name").alias("node"), F.lit("application").alias("kind"),
        message_signature(F.col("message")).alias("signature"), F.col("log_time").alias("ts"), "severity",
    )
    out = run_to_end(spark, errors, "ts", lateness, lambda rows: windows.incident_sessions(rows, gap_seconds), scratch_dir(spark, "stream-incidents"))
    name = faults.incident_id(F.col("node"), F.col("kind"), F.col("signature"), F.col("first_ts"))
    return out.select(name.alias("incident_id"), "node", "kind", "signature", "first_ts", "last_ts", "n", "severity")
