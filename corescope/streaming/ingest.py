"""Continuous ingest from the bus.

Each micro-batch keeps the records no earlier batch has had, however late they
arrive, decodes them and writes tables and quarantine idempotently by batch id.
The checkpoint makes a restart resume after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corescope.sources import bus
from corescope.sources import feed as fd
from corescope.streaming import offsets
from corescope.streaming.sinks import run_to_completion, write_batch

ROUTE_COLUMNS = {
    "metrics": fd.METRIC_COLUMNS,
    "sessions": fd.SESSION_COLUMNS,
    "logs": fd.LOG_COLUMNS,
    "syslog": fd.SYSLOG_COLUMNS,
    "flows": fd.FLOW_COLUMNS,
    "gtp": fd.GTP_COLUMNS,
}
# JSON lines keep timestamps to the microsecond and write NULL fields.
JSON_LINE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# What tells written from rejected records, and the rejects' own columns.
OUTCOME_COLUMNS = [*fd.RECORD_KEY, "bus_ts", "route", "outcome", "reason", "rejected_value"]

# Column holding the time that decides a row's day partition.
DAY_COLUMN = {"metrics": "timestamp", "sessions": "timestamp", "logs": "timestamp", "syslog": "timestamp",
              "flows": "first_seen", "gtp": "timestamp"}


def decode_batch(batch: DataFrame, route: str, app_ports: DataFrame | None = None) -> DataFrame:
    """Decode one route of an already deduplicated batch."""
    d = fd.decode_route(batch, route, dedup=False)
    if route == "flows":
        d = bus.with_application(d, app_ports)
    return d


def write_route(decoded: DataFrame, route: str, table: str, batch_id: int, extra: Sequence[str] = ()) -> None:
    write_batch(fd.written(decoded, [*ROUTE_COLUMNS[route], *extra]), table, batch_id, DAY_COLUMN[route])


def rejects(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("outcome") == "rejected").select(
        *fd.RECORD_KEY, "route", F.col("bus_ts").alias("timestamp"), "reason", F.col("rejected_value").alias("value")
    )


def memory_of(table: str) -> str:
    """Folder with the ranges of records that went into ``table``."""
    return table.rstrip("/") + "-records"


def _start(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], memory: str, checkpoint: str, available_now: bool,
    decode: Callable[[DataFrame], DataFrame] = lambda batch: batch,
):
    """Pass the new records of every micro-batch to ``handle`` and remember them. ``decode`` turns
    records into the rows, one for each, that are compared with earlier ones and kept meanwhile."""

    def once(batch: DataFrame, batch_id: int) -> None:
        new = offsets.unseen(decode(batch), memory, batch_id).persist()
        try:
            handle(new, batch_id)
            offsets.remember(new, memory, batch_id)
        finally:
            new.unpersist()

    writer = stream.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_route_ingest(
    spark: SparkSession,
    feed_path: str,
    route: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    app_ports: DataFrame | None = None,
    available_now: bool = True,
    extra: Sequence[str] = (),
    max_files: int | None = None,
):
    """Start the continuous job of one route: bus -> decode -> table + quarantine.
    ``extra`` names further decoded columns to store.

    Each value is parsed once, where it is read. From then on only the columns to store are
    shuffled and kept, a small part of the JSON text."""
    stored = {*OUTCOME_COLUMNS, *ROUTE_COLUMNS[route], *extra}

    def decode(batch: DataFrame) -> DataFrame:
        decoded = fd.decode_route(batch, route, dedup=False)
        return decoded.select(*[c for c in decoded.columns if c in stored])

    def handle(new: DataFrame, batch_id: int) -> None:
        rows = bus.with_application(new, app_ports) if route == "flows" else new
        write_route(rows, route, table, batch_id, extra)
        write_batch(rejects(new), quarantine, batch_id, "timestamp")

    stream = fd.read_feed_stream(spark, feed_path, max_files).where(fd.route_predicate(route))
    return _start(stream, handle, memory_of(table), checkpoint, available_now, decode)


def run_route_ingest(spark, feed_path, route, table, quarantine, checkpoint, app_ports=None, **options) -> None:
    run_to_completion(start_route_ingest(spark, feed_path, route, table, quarantine, checkpoint, app_ports, **options))


def _print_all(df: DataFrame) -> None:
    for line in df.toJSON().toLocalIterator():
        print(line)


def start_fanout_ingest(
    spark: SparkSession,
    feed_path: str,
    tables: dict[str, str],
    quarantine: str,
    accounting: str,
    checkpoint: str,
    app_ports: DataFrame | None = None,
    test: bool = False,
    available_now: bool = True,
    max_files: int | None = None,
    extra: dict[str, Sequence[str]] | None = None,
):
    """The continuous entry point: one read of the bus per micro-batch feeds the
    decoders of all routes in ``tables``; each writes its table, rejects go to
    one quarantine, and per-route counts (records, written, rejected, dropped)
    go to the accounting table. In test mode all rows are printed instead.
    ``app_ports`` names the applications of flows; ``extra`` has further decoded
    columns to store, by route."""

    def handle(new: DataFrame, batch_id: int) -> None:
        decoded = {route: decode_batch(new, route, app_ports).persist() for route in tables}
        unrouted = new.where(fd.route_column().isNull()).select(F.lit(fd.NO_ROUTE).alias("route"), F.lit("dropped").alias("outcome"))
        outcomes = reduce(DataFrame.unionByName, [d.select("route", "outcome") for d in decoded.values()], unrouted)
        rejected = reduce(DataFrame.unionByName, map(rejects, decoded.values()))
        try:
            if test:
                for route, rows in decoded.items():
                    _print_all(fd.written(rows, ROUTE_COLUMNS[route]))
                _print_all(rejected)
                return
            for route, rows in decoded.items():
                write_route(rows, route, tables[route], batch_id, (extra or {}).get(route, ()))
            write_batch(rejected, quarantine, batch_id, "timestamp")
            write_batch(bus.route_accounting(outcomes), accounting, batch_id, None)
        finally:
            for rows in decoded.values():
                rows.unpersist()

    return _start(fd.read_feed_stream(spark, feed_path, max_files), handle, memory_of(accounting), checkpoint, available_now)


def start_text_export(
    spark: SparkSession,
    feed_path: str,
    folder: str,
    checkpoint: str,
    names=fd.MONITORED_CONTAINERS,
    available_now: bool = True,
    max_files: int | None = None,
):
    """Listed containers' flattened samples written as one JSON text line each.
    A retried batch replaces its own lines."""

    def handle(new: DataFrame, batch_id: int) -> None:
        rows = bus.node_metrics(fd.decode_route(new, "metrics", names, dedup=False), names)
        lines = rows.select(F.to_json(F.struct(*rows.columns), JSON_LINE_OPTIONS).alias("value"), F.lit(batch_id).alias("batch_id"))
        lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").text(folder)

    stream = fd.read_feed_stream(spark, feed_path, max_files).where(fd.route_predicate("metrics"))
    return _start(stream, handle, memory_of(folder), checkpoint, available_now)


def start_stream_dedup(spark: SparkSession, feed_path: str, folder: str, checkpoint: str, available_now: bool = True, max_files: int | None = None):
    """Pass each bus record's first arrival and drop its repeats."""
    return _start(
        fd.read_feed_stream(spark, feed_path, max_files), lambda new, batch_id: write_batch(new, folder, batch_id),
        memory_of(folder), checkpoint, available_now,
    )
