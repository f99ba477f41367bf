"""Jobs over decoded telemetry: series, alarms, sessions, flows, logs and faults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corescope.functions.timecols import seconds_between, utc_day
from corescope.operators import alarms, capacity, correlate, faults, flows, impact, logs, sessions, subscribers, timeseries, tunnels
from corescope.sources import broker, bus
from corescope.sources import feed as fd
from corescope.sources import subscribers as subs
from corescope.sources.tables import exists, load_table, materialize, scratch_dir, table_path
from corescope.streaming.ingest import memory_of
from corescope.streaming.offsets import remember_rerun


def _feed(spark, base):
    return fd.read_feed(spark, table_path(base, "telemetry_feed"))


def _samples(spark, base, extra=False):
    return bus.container_metrics(_feed(spark, base), extra=extra)


def _sla(spark, base, done=None):
    done = bus.sessions(_feed(spark, base)) if done is None else done
    return sessions.session_sla(done, load_table(spark, base, "service_levels"))


def _parsed_nf(spark, base):
    return logs.parse_nf_logs(bus.nf_logs(_feed(spark, base)))


def _parsed_syslog(spark, base):
    return logs.parse_syslog_lines(load_table(spark, base, "syslog_lines"))


def _attributed(spark, base):
    f = bus.flow_records(_feed(spark, base), load_table(spark, base, "app_ports"))
    return flows.attribute_flows(f, load_table(spark, base, "ip_leases"))


# ---------------------------------------------------------------- series

def counter_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per-second counter rates of every monitored container series."""
    return timeseries.counter_rates(_samples(spark, base))


def daily_container_summary(spark: SparkSession, base: str) -> DataFrame:
    """Samples, peak memory and bytes received per container and UTC day."""
    samples = _samples(spark, base).select(*timeseries.SERIES, *timeseries.SAMPLE_ORDER, "mem_usage", "rx_bytes")
    return timeseries.daily_container_summary(materialize(samples, "summary-samples"))


def metrics_table(spark: SparkSession, base: str) -> DataFrame:
    """The metrics table after merging the stored bus into it: one row per
    machine, container and sample time, keeping the record that arrived last."""
    path = scratch_dir(spark, "metrics-table")
    merge_metrics_table(spark, bus.container_metrics(_feed(spark, base), extra=True), path)
    kept = [c for c in fd.METRIC_COLUMNS if c not in fd.RECORD_KEY]
    return spark.read.parquet(path).select(*kept)


def _latest_samples(spark, base):
    rows = _samples(spark, base, extra=True).select(*fd.METRIC_COLUMNS, "bus_ts")
    return timeseries.latest_per_sample_time(rows)


def container_restarts(spark: SparkSession, base: str) -> DataFrame:
    """Restarts: samples whose CPU counter fell back."""
    return timeseries.container_restarts(_latest_samples(spark, base))


def sample_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Holes in each container's sample series."""
    return timeseries.sample_gaps(_latest_samples(spark, base))


def metrics_backfill_day(spark: SparkSession, base: str, day: dt.date | str = "2026-11-02") -> DataFrame:
    """The partition of ``day`` (UTC) after its rerun from the stored bus."""
    path = scratch_dir(spark, "metrics-by-day")
    rerun_metrics_day(spark, base, path, str(day))
    return spark.read.parquet(f"{path}/day={day}").select(*fd.METRIC_COLUMNS)


# ---------------------------------------------------------------- alarms

def threshold_breaches(spark: SparkSession, base: str) -> DataFrame:
    """Samples against every alarm rule, with the breach flag."""
    return alarms.threshold_breaches(_samples(spark, base, extra=True), load_table(spark, base, "alarm_rules"))


def damped_alarms(spark: SparkSession, base: str, hold_seconds: float = 60) -> DataFrame:
    """Alarm raises and clears, ignoring flaps shorter than the hold time."""
    return _damped(_samples(spark, base, extra=True), load_table(spark, base, "alarm_rules"), hold_seconds)


def _damped(samples: DataFrame, rules: DataFrame, hold_seconds: float = 60) -> DataFrame:
    flags = alarms.threshold_breaches(samples, rules).where("breached is not null")
    breaches = materialize(flags.select(*timeseries.SERIES, *timeseries.SAMPLE_ORDER, "metric", "value", "breached"), "threshold_breaches")
    return alarms.damped_alarms(breaches, hold_seconds)


def anomaly_scores(spark: SparkSession, base: str, lookback: int = 60, z: float = 3.0) -> DataFrame:
    """CPU samples scored against their own recent history."""
    return alarms.anomaly_scores(counter_rates(spark, base), lookback, z)


# ---------------------------------------------------------------- sessions

def session_sla(spark: SparkSession, base: str) -> DataFrame:
    """Sessions marked against their service level."""
    return _sla(spark, base)


def qoe_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Quality of experience per subscriber, service and day."""
    return sessions.qoe_scorecard(_sla(spark, base))


def approx_distinct_subscribers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct subscribers per hour and service."""
    return sessions.approx_distinct_subscribers(bus.sessions(_feed(spark, base)))


def approx_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate response-time quantiles per service and hour."""
    return sessions.approx_latency_quantiles(bus.sessions(_feed(spark, base)))


def load_vs_demand(spark: SparkSession, base: str, window_seconds: float = 300) -> DataFrame:
    """CPU load per container and window next to session demand."""
    return capacity.load_vs_demand(_samples(spark, base), _sla(spark, base), window_seconds)


def capacity_headroom(spark: SparkSession, base: str) -> DataFrame:
    """Session demand at which each container reaches its CPU limit."""
    return capacity.capacity_headroom(load_vs_demand(spark, base), load_table(spark, base, "containers"))


# ---------------------------------------------------------------- flows

def flow_sla_alarms(spark: SparkSession, base: str) -> DataFrame:
    """Flows below their application's throughput target."""
    app_ports = load_table(spark, base, "app_ports")
    return flows.flow_sla_alarms(bus.flow_records(_feed(spark, base), app_ports), app_ports)


def delivered_vs_plan(spark: SparkSession, base: str) -> DataFrame:
    """Peak delivered throughput against the subscriber's plan."""
    plans = subs.subscriber_plans(subs.current_profiles(load_table(spark, base, "subscribers")))
    return flows.delivered_vs_plan(_attributed(spark, base), plans)


def top_talkers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top subscribers by bytes per day."""
    return flows.top_talkers(_attributed(spark, base), k)


def slice_usage(spark: SparkSession, base: str) -> DataFrame:
    """Traffic per slice, data network and hour."""
    return flows.slice_usage(_attributed(spark, base))


def lease_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Leases that held one address at the same time."""
    return flows.lease_conflicts(load_table(spark, base, "ip_leases"))


# ---------------------------------------------------------------- logs

def parse_nf_logs(spark: SparkSession, base: str) -> DataFrame:
    """Parsed network-function log lines."""
    return _parsed_nf(spark, base).drop("bus_ts")


def parse_syslog_lines(spark: SparkSession, base: str) -> DataFrame:
    """Parsed raw syslog lines."""
    return _parsed_syslog(spark, base).drop("_line")


def filter_severity(spark: SparkSession, base: str) -> DataFrame:
    """Warning-or-worse NF log and syslog lines on one scale."""
    return logs.filter_severity(_parsed_nf(spark, base), _parsed_syslog(spark, base))


def access_log_status(spark: SparkSession, base: str) -> DataFrame:
    """HTTP requests per function, hour and status, with the 5xx share."""
    return logs.access_log_status(_parsed_nf(spark, base))


def log_signature_counts(spark: SparkSession, base: str) -> DataFrame:
    """Warning-or-worse log lines per masked signature."""
    return logs.log_signature_counts(_parsed_nf(spark, base))


def publish_json(spark: SparkSession, base: str) -> DataFrame:
    """Raw syslog lines re-published as JSON bus records, read back from the file sink."""
    path = scratch_dir(spark, "published")
    broker.publish(logs.publish_json(_parsed_syslog(spark, base)), path=path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- faults

def fault_log(spark: SparkSession, base: str, service_node: str = "upf") -> DataFrame:
    """Threshold, service, application and system faults under one schema."""
    return _faults_in(spark, base, _fault_sources(spark, base), service_node)


def _fault_sources(spark, base):
    """Records that faults come from, after one read of the bus."""
    return bus.stored_routes(_feed(spark, base), "metrics", "sessions", "logs")


def _faults_in(spark, base, records: dict[str, DataFrame], service_node="upf"):
    rules = load_table(spark, base, "alarm_rules")
    samples = fd.written(records["metrics"], fd.METRIC_COLUMNS + bus.METRIC_EXTRA)
    return faults.fault_log(
        _damped(samples, rules), rules, _sla(spark, base, fd.written(records["sessions"], fd.SESSION_COLUMNS)),
        logs.parse_nf_logs(fd.written(records["logs"], fd.LOG_COLUMNS)), _parsed_syslog(spark, base), service_node,
    )


def group_faults(spark: SparkSession, base: str, gap_seconds: float = 600) -> DataFrame:
    """Faults merged into incidents separated by quiet gaps."""
    return faults.group_faults(materialize(fault_log(spark, base), "fault_log"), gap_seconds)


def correlate_faults(spark: SparkSession, base: str, tolerance_seconds: float = 300) -> DataFrame:
    """Incidents starting close together."""
    return faults.correlate_faults(materialize(group_faults(spark, base), "incidents"), tolerance_seconds)


def dependency_closure(spark: SparkSession, base: str) -> DataFrame:
    """Transitive start-up dependencies of every container."""
    return faults.dependency_closure(spark, load_table(spark, base, "containers"))


def root_causes(spark: SparkSession, base: str) -> DataFrame:
    """Each incident blamed on the furthest-upstream correlated incident."""
    inc = materialize(group_faults(spark, base), "incidents")
    return faults.root_causes(inc, dependency_closure(spark, base))


def next_actions(spark: SparkSession, base: str) -> DataFrame:
    """Playbook action for each root-cause incident."""
    inc = materialize(group_faults(spark, base), "incidents")
    causes = faults.root_causes(inc, dependency_closure(spark, base))
    return faults.next_actions(causes, inc, load_table(spark, base, "playbook"))


def fault_impact(spark: SparkSession, base: str) -> DataFrame:
    """Sessions and subscribers that each root-cause incident touched."""
    records = _fault_sources(spark, base)
    inc = materialize(faults.group_faults(materialize(_faults_in(spark, base, records), "fault_log")), "incidents")
    periods = materialize(impact.root_periods(faults.root_causes(inc, dependency_closure(spark, base)), inc), "root-periods")
    done = fd.written(records["sessions"], fd.SESSION_COLUMNS)
    rows = materialize(_sla(spark, base, done).select("timestamp", "imsi", "breached"), "session-times")
    return impact.fault_impact(periods, rows)


# ---------------------------------------------------------------- other

def correlate_metrics_syslog(spark: SparkSession, base: str, window_seconds: float = 10) -> DataFrame:
    """Container samples paired with syslog from the same machine and window."""
    f = _feed(spark, base)
    return correlate.correlate_metrics_syslog(bus.container_metrics(f), bus.syslog_messages(f), window_seconds)


def gtp_failure_rates(spark: SparkSession, base: str) -> DataFrame:
    """Tunnel signalling failure rates per message type and tracking area."""
    return tunnels.gtp_failure_rates(bus.gtp_records(_feed(spark, base)))


def current_subscriber_profiles(spark: SparkSession, base: str) -> DataFrame:
    """The current-profile table after merging the provisioning history into it."""
    state = materialize(subs.merge_profiles(None, load_table(spark, base, "subscribers")), "subscriber-profiles")
    return subs.current_profiles(state)


def subscriber_plans(spark: SparkSession, base: str) -> DataFrame:
    """Current plans flattened per subscriber, slice and data network."""
    return subs.subscriber_plans(subs.current_profiles(load_table(spark, base, "subscribers")))


def late_arrivals(spark: SparkSession, base: str, threshold_seconds: float = 300) -> DataFrame:
    """Records that reached the bus long after their event time."""
    records = bus.stored_routes(_feed(spark, base), "metrics", "sessions", "logs", "flows")

    def times(rows: DataFrame, route: str, event_time: str) -> DataFrame:
        return rows.select(*fd.RECORD_KEY, F.lit(route).alias("route"), F.col(event_time).alias("event_time"), "bus_ts")

    rows = (
        times(records["metrics"].where(F.col("reason").isNull()), "metrics", "timestamp")
        .unionByName(times(records["sessions"].where(F.col("outcome") == "written"), "sessions", "x_payload_ts"))
        .unionByName(times(logs.parse_nf_logs(fd.written(records["logs"], fd.LOG_COLUMNS)), "logs", "log_time"))
        .unionByName(times(records["flows"].where(F.col("outcome") == "written"), "flows", "last_seen"))
        .where(F.col("event_time").isNotNull())
    )
    delay = seconds_between(F.col("bus_ts"), F.col("event_time"))
    return rows.where(delay > threshold_seconds).select(
        *fd.RECORD_KEY, "route", "event_time", F.col("bus_ts").alias("arrival"), delay.alias("delay_seconds")
    )


def flow_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Flows, bytes and throughput percentiles per application and day."""
    return flows.daily_summary(bus.flow_records(_feed(spark, base), load_table(spark, base, "app_ports")))


def tracking_area_quality(spark: SparkSession, base: str) -> DataFrame:
    """Service quality per tracking area and hour."""
    return sessions.tracking_area_quality(_sla(spark, base), bus.gtp_records(_feed(spark, base)))


def subscriber_trace(spark: SparkSession, base: str) -> DataFrame:
    """Everything known about each subscriber in time order."""
    records = bus.stored_routes(_feed(spark, base), "sessions", "gtp", "flows", "logs")
    kept = {route: rows.where(F.col("outcome") == "written") for route, rows in records.items()}
    attributed = flows.attribute_flows(kept["flows"], load_table(spark, base, "ip_leases"))
    return subscribers.subscriber_trace(kept["sessions"], kept["gtp"], attributed, logs.parse_nf_logs(kept["logs"]))


def examples_from_telemetry(spark: SparkSession, base: str) -> DataFrame:
    """Training examples rebuilt from the bus, one per container and minute."""
    return timeseries.examples_per_minute(_samples(spark, base), bus.sessions(_feed(spark, base)))


# ---------------------------------------------------------------- table maintenance

def rerun_metrics_day(spark: SparkSession, base: str, table: str, day: str) -> None:
    """Rebuild one UTC day of the streaming metrics table from the stored bus.

    Only ``<table>/day=<day>`` is replaced (its micro-batch folders included);
    other days and the streaming job's checkpoint are not touched, and a
    second run writes the same partition. The records are remembered as ingested, so
    a stream that has not come to them yet will not add them again."""
    rerun = -1 - dt.date.fromisoformat(day).toordinal()  # a batch number of this day's own
    rows = materialize(_samples(spark, base, extra=True).where(utc_day(F.col("timestamp")) == F.lit(day).cast("date")), "day-rerun")
    remember_rerun(rows, memory_of(table), day)
    rows = rows.select(*fd.METRIC_COLUMNS).withColumn("batch_id", F.lit(rerun))
    rows.write.mode("overwrite").partitionBy("batch_id").parquet(f"{table.rstrip('/')}/day={day}")


def merge_metrics_table(spark: SparkSession, updates: DataFrame, table: str) -> None:
    """Merge decoded samples (with ``bus_ts``) into a table keyed by machine,
    container and sample time, partitioned by UTC day. The record that
    arrived last wins, so merging the same rows again or in any batch order
    gives the same table; only the days present in ``updates`` are read and
    rewritten."""
    cols = fd.METRIC_COLUMNS + ["bus_ts"]
    new = updates.select(*cols)
    if exists(spark, table):
        new = materialize(new, "metrics-updates")  # read twice: for its days, then for its rows
        days = [r[0] for r in new.select(utc_day(F.col("timestamp")).alias("d")).distinct().collect()]
        old = spark.read.parquet(table).where(F.col("day").isin(days)).select(*cols)
        both = old.unionByName(new)
    else:
        both = new
    key = ["machine_name", "container_name", "timestamp"]
    rest = [c for c in cols if c not in key + ["bus_ts", "partition", "offset"]]
    latest = F.max(F.struct("bus_ts", "partition", "offset", *rest))
    merged = both.groupBy(*key).agg(latest.alias("_r")).select(
        *key, *[F.col("_r")[c].alias(c) for c in ["bus_ts", "partition", "offset", *rest]]
    )
    staged = materialize(merged, "metrics-merge")
    (staged.withColumn("day", utc_day(F.col("timestamp"))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))
