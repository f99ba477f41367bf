"""Merging the small files that continuous writing leaves in each day.

The merged files of a table are written beside it first, in a folder that readers pass over.
A journal then names every folder to take out and to put in. From there on only
folders are renamed, and an interrupted swap is finished by the next run, which reads the
journal before anything else. A day is out of sight only between two renames.

Nothing is deleted: replaced folders stay under ``_replaced-<run>`` in the table's folder,
where readers do not look, until whoever looks after the storage removes them."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corescope.sources.tables import exists

TARGET_BYTES = 128 * 1024 * 1024
COUNTS = "day date, rows bigint, files_before bigint, files_after bigint"
#: Batch numbers of merged folders start here, below those of streams and reruns.
FIRST_MERGED = -1_000_000_000


class Folder:
    """A folder in any storage that Spark reaches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.jvm, self.path = spark.sparkContext._jvm, path.rstrip("/")
        self.system = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}".rstrip("/"))

    def names(self) -> list[str]:
        return sorted(status.getPath().getName() for status in self.system.listStatus(self._path("")))

    def move(self, old: str, new: str) -> None:
        """Rename a part of the folder, unless an earlier run has done so."""
        if not self.system.exists(self._path(old)):
            return
        self.system.mkdirs(self._path(new).getParent())
        if self.system.exists(self._path(new)) or not self.system.rename(self._path(old), self._path(new)):
            raise OSError(f"cannot move {old} to {new} in {self.path}")

    def write(self, name: str, text: str) -> None:
        """Write a small file that appears whole or not at all."""
        out = self.system.create(self._path(f"_new{name}"))
        out.write(bytearray(text.encode()))
        out.close()
        self.move(f"_new{name}", name)

    def read(self, name: str) -> str:
        file = self.system.open(self._path(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
        finally:
            file.close()


def _moves(journal: dict) -> Iterator[tuple[str, str]]:
    """Renames of a swap in order: the old folders of a day leave, its merged one comes."""
    run = journal["run"]
    for day, old in journal["days"].items():
        for folder in old:
            yield f"{day}/{folder}", f"_replaced-{run}/{day}/{folder}"
        yield f"_merged-{run}/{day}", f"{day}/batch_id={journal['batch_id']}"


def finish_swaps(spark: SparkSession, table: str) -> None:
    """Carry out what interrupted runs had still to rename."""
    folder = Folder(spark, table)
    for name in folder.names():
        if name.startswith("_swap-"):
            for old, new in _moves(json.loads(folder.read(name))):
                folder.move(old, new)
            folder.move(name, name.replace("_swap-", "_swapped-"))


def _files(spark: SparkSession, table: str) -> DataFrame:
    """``day, folder, batch, bytes`` of every data file, from the listing of the table's folder: no file is opened."""
    part = lambda name: F.regexp_extract("path", f"/({name}=[^/]*)/", 1)
    return spark.read.format("binaryFile").load(table).select("day", part("day").alias("folder"), part("batch_id").alias("batch"), F.col("length").alias("bytes"))


def compact(spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES, running_batch: int | None = None) -> DataFrame:
    """Merge the files of each day of a table written by ``write_batch`` into one for each begun ``target_bytes``,
    and return ``day, rows, files_before, files_after``. Days with few enough files are left as they are.

    A stream that stopped in the middle of a batch writes that batch again: its number is ``running_batch``, and
    its folders are left alone. While a stream is running, that is the batch it has begun last."""
    if not exists(spark, table):
        return spark.createDataFrame([], COUNTS)
    finish_swaps(spark, table)
    days = _files(spark, table).groupBy("day", "folder").agg(
        F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.collect_set("batch").alias("batches"),
        F.count_if(F.col("batch") == f"batch_id={running_batch}").alias("running"),
    ).collect()  # a row for each day
    slices = {day.folder: max(1, day.bytes // target_bytes) for day in days}
    small = [day for day in days if day.files - day.running > slices[day.folder]]
    if small:
        run = uuid.uuid4().hex[:12]
        journal = {"run": run, "days": {day.folder: [b for b in sorted(day.batches) if b != f"batch_id={running_batch}"] for day in small}}
        taken = [int(b.split("=")[1]) for day in days for b in day.batches]
        journal["batch_id"] = min([FIRST_MERGED, *taken]) - 1
        for day in small:
            _merge(spark, table, day.folder, journal["days"][day.folder], slices[day.folder], f"{table}/_merged-{run}/{day.folder}")
        Folder(spark, table).write(f"_swap-{run}", json.dumps(journal))
        finish_swaps(spark, table)
    rows = spark.read.parquet(table).groupBy("day").agg(F.count("*").alias("rows"))
    after = dict(_files(spark, table).groupBy("day").count().collect())
    files = spark.createDataFrame([(day.day, day.files, after.get(day.day)) for day in days], "day date, files_before bigint, files_after bigint")
    return rows.join(F.broadcast(files), rows["day"].eqNullSafe(files["day"])).select(rows["day"], "rows", "files_before", "files_after")


def _merge(spark: SparkSession, table: str, day: str, batches: list[str], files: int, path: str) -> None:
    rows = spark.read.parquet(*[f"{table}/{day}/{batch}" for batch in batches])
    rows.repartition(files).write.parquet(path)
