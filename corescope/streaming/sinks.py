"""Idempotent table writes for micro-batches, and reading their results.

A micro-batch may be retried after a failure. Each batch's rows go to
partitions ``day=<UTC day>/batch_id=<id>`` written with dynamic partition
overwrite, so a retry replaces exactly what the failed attempt wrote and
never duplicates it. A batch rerun of one day replaces the whole ``day=``
folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corescope.functions.timecols import utc_day
from corescope.sources.tables import exists


def write_batch(df: DataFrame, path: str, batch_id: int, day_col: str | None = "timestamp") -> None:
    """Write one micro-batch's rows idempotently under ``path``."""
    day = utc_day(F.col(day_col)) if day_col else F.lit(None).cast("date")
    out = df.withColumn("day", day).withColumn("batch_id", F.lit(int(batch_id)))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch_id")
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A table written by ``write_batch``; empty when no batch wrote rows."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge-on-read for tables of upserted rows: per key, the row of the
    latest batch."""
    latest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in df.columns if c not in keys and c != "batch_id"]))
    rest = [c for c in df.columns if c not in keys and c != "batch_id"]
    return df.groupBy(*keys).agg(latest.alias("_r")).select(*keys, *[F.col("_r")[c].alias(c) for c in rest])


def run_to_completion(query) -> None:
    """Wait for a query started with the availableNow trigger and surface its error."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def start_append(rows: DataFrame, path: str, checkpoint: str, day_col: str | None = None, available_now: bool = True):
    """Append the rows of a stream to a table; a repeated batch replaces its own."""
    writer = rows.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, path, batch_id, day_col)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


#: The store that keyed state with timers needs. It also keeps state on disk in place of the heap.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside a ``with`` block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


#: Later than any event: a row of this time makes the watermark pass everything.
END_OF_INPUT = "9999-01-01 00:00:00"


def run_to_end(
    spark: SparkSession, rows: DataFrame, ts: str, lateness: str, job: Callable[[DataFrame], DataFrame], work: str, complete: bool = True
) -> DataFrame:
    """Run ``job`` over a stream whose input is complete and return its table,
    kept with all else under ``work``. Where the input is not ``complete`` yet, a
    later call goes on from there.

    Results are final once the watermark passes them. When all rows are read, a
    mark of END_OF_INPUT joins the stream and the job goes on from its
    checkpoint, which releases what is still held. The mark itself is no input
    of the job. On a live bus there is no mark."""
    empty = spark.createDataFrame([], rows.schema)
    empty.write.mode("append").parquet(work + "/marks")
    marks = spark.readStream.schema(rows.schema).parquet(work + "/marks")
    stream = rows.unionByName(marks).withWatermark(ts, lateness)
    out = job(stream.where(F.col(ts) < F.lit(END_OF_INPUT).cast("timestamp")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, work + "/table", batch_id, None)

    def run() -> None:
        writer = out.writeStream.outputMode("append").foreachBatch(handle).option("checkpointLocation", work + "/checkpoint")
        run_to_completion(writer.trigger(availableNow=True).start())

    with settings(spark, STATE_STORE):
        run()
        if complete:
            mark = [F.lit(END_OF_INPUT if f.name == ts else None).cast(f.dataType).alias(f.name) for f in rows.schema]
            spark.range(1).select(*mark).write.mode("append").parquet(work + "/marks")
            run()
    schema = out.withColumns({"day": F.lit(None).cast("date"), "batch_id": F.lit(0)}).schema
    return read_table(spark, work + "/table", schema).drop("day", "batch_id")
