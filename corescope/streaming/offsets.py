"""Which bus records a table has had, kept as ranges of offsets.

A partition of the bus numbers its records without repeats, so what a job has read of it
is a few ranges, however many records they hold. A range more is kept only for each gap:
records still to come, or numbers the broker never gave out.

The memory has two places, for even and odd batches. A batch reads what the one before it
left and writes its own, so that a batch repeated after a failure starts from the same."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corescope.sources.feed import RECORD_KEY
from corescope.sources.tables import exists

RANGES = "topic string, partition int, first bigint, last bigint"
#: Records are compared with ranges in blocks of 2 ** BLOCK_BITS offsets of a partition.
BLOCK_BITS = 16


def _block(column: str):
    return F.shiftright(column, BLOCK_BITS)


def _runs(records: DataFrame) -> DataFrame:
    """Ranges of offsets without a gap, for distinct records; a run ends with its block."""
    order = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    rows = records.select(*RECORD_KEY, _block("offset").alias("block"))
    runs = rows.withColumn("run", F.col("offset") - F.row_number().over(order)).groupBy("topic", "partition", "block", "run")
    return runs.agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("block", "run")


def united(ranges: DataFrame) -> DataFrame:
    """The fewest ranges that hold the same offsets."""
    order = Window.partitionBy("topic", "partition").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = ranges.withColumn("begins", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
    return begins.withColumn("n", F.sum("begins").over(order)).groupBy("topic", "partition", "n").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    ).drop("n")


def remembered(spark: SparkSession, memory: str, batch_id: int) -> DataFrame:
    """Ranges of all batches before ``batch_id`` and of all reruns."""
    places = [f"{memory}/place={(batch_id - 1) % 2}"] if batch_id else []
    found = [spark.read.schema(RANGES).parquet(p).select("topic", "partition", "first", "last") for p in [*places, f"{memory}/reruns"] if exists(spark, p)]
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], RANGES))


def remember(new: DataFrame, memory: str, batch_id: int) -> None:
    """Add the distinct records ``new`` of a batch to what the batch before left."""
    spark = new.sparkSession
    ranges = united(remembered(spark, memory, batch_id).unionByName(_runs(new)))
    ranges.write.mode("overwrite").parquet(f"{memory}/place={batch_id % 2}")


def remember_rerun(new: DataFrame, memory: str, name: str) -> None:
    """Add the distinct records of a batch rerun; a repeated rerun of one ``name`` replaces its ranges."""
    united(_runs(new)).write.mode("overwrite").parquet(f"{memory}/reruns/rerun={name}")


def unseen(batch: DataFrame, memory: str, batch_id: int) -> DataFrame:
    """The records of a micro-batch that are in no remembered range, each once.

    Records and ranges are sorted together in each block, so one shuffle finds replays inside the
    batch as well as those of earlier batches, and no record is turned away for being late."""
    ranges = remembered(batch.sparkSession, memory, batch_id)
    block = F.explode(F.sequence(_block("first"), _block("last")))
    pieces = ranges.select("topic", "partition", "last", "first", block.alias("block")).select(
        "topic", "partition", "block", F.greatest("first", F.shiftleft("block", BLOCK_BITS)).alias("offset"), F.col("last").alias("until")
    )
    rows = batch.withColumn("block", _block("offset")).unionByName(pieces, allowMissingColumns=True)
    order = Window.partitionBy("topic", "partition", "block").orderBy("offset", F.col("until").desc_nulls_last())
    known = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, 0)) >= F.col("offset")
    repeated = F.lag("offset").over(order) == F.col("offset")
    marked = rows.withColumn("known", F.coalesce(known, F.lit(False)) | F.coalesce(repeated, F.lit(False)))
    return marked.where("until is null and not known").select(*batch.columns)
