"""Archived topics, read as a stream with an offset for each partition.

An archive holds the records of each topic partition in files of their own, under
``topic=<name>/partition=<n>``. ``TopicLog`` takes the options of Spark's Kafka source, with
the archive's folder in place of the servers, and gives the same columns. So a continuous
job can be replayed from an archive, or run where there is no broker, by the name of its source
alone."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
#: Most records in a file of an archive. A task reads one file.
SPLIT = 100_000
EARLIEST, LATEST = -2, -1


def archive(records: DataFrame, path: str) -> None:
    """Append distinct bus records to an archive, key and value as UTF-8 bytes."""
    rows = records.select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), "topic", "partition", "offset", "timestamp"
    )
    rows = rows.repartition("topic", "partition", F.floor(F.col("offset") / SPLIT)).sortWithinPartitions("topic", "partition", "offset")
    rows.write.mode("append").option("maxRecordsPerFile", SPLIT).partitionBy("topic", "partition").parquet(path)


@dataclass
class Stretch(InputPartition):
    """Offsets ``first`` up to, not including, ``end`` of a topic partition that lie in one file."""

    topic: str
    partition: int
    first: int
    end: int
    file: str


class TopicLogReader(DataSourceStreamReader):
    """Offsets are the next ones to read: ``{topic: {partition: offset}}``, as the broker states them."""

    def __init__(self, path: str, topics: list[str], starting: str) -> None:
        self.path, self.topics, self.starting = path, topics, starting

    def _files(self) -> dict[tuple[str, int], list[tuple[int, int, str]]]:
        """First and last offset of each file, from its footer, for each partition of the topics."""
        system, root = fs.FileSystem.from_uri(self.path)
        found = {}
        for topic in self.topics:
            # a record is first archived under a temporary name, in a folder that begins with an underscore
            under = fs.FileSelector(f"{root}/topic={quote(topic, safe='-_. ')}", recursive=True, allow_not_found=True)
            for info in system.get_file_info(under):
                if info.type == fs.FileType.File and info.base_name.endswith(".parquet") and not info.base_name.startswith((".", "_")):
                    partition = int(info.path.rsplit("partition=", 1)[1].split("/")[0])
                    with system.open_input_file(info.path) as file:
                        footer = pq.ParquetFile(file).metadata
                    at = footer.schema.to_arrow_schema().get_field_index("offset")
                    spans = [footer.row_group(i).column(at).statistics for i in range(footer.num_row_groups)]
                    if spans:
                        found.setdefault((topic, partition), []).append((min(s.min for s in spans), max(s.max for s in spans), info.path))
        return found

    def _offsets(self, end: bool) -> dict:
        offsets: dict = {}
        for (topic, partition), files in sorted(self._files().items()):
            offsets.setdefault(topic, {})[str(partition)] = max(f[1] for f in files) + 1 if end else min(f[0] for f in files)
        return offsets

    def initialOffset(self) -> dict:
        if self.starting in ("earliest", "latest"):
            return self._offsets(end=self.starting == "latest")
        stated, bounds = json.loads(self.starting), {EARLIEST: self._offsets(False), LATEST: self._offsets(True)}
        return {
            topic: {p: bounds[stated[topic][p]][topic][p] if stated.get(topic, {}).get(p) in bounds else stated.get(topic, {}).get(p, first) for p, first in of.items()}
            for topic, of in bounds[EARLIEST].items()
        }

    def latestOffset(self) -> dict:
        return self._offsets(end=True)

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        """A partition that appeared after ``start`` is read from its first record. There is a stretch
        for each file, however far apart the offsets are."""
        stretches = []
        for (topic, partition), files in sorted(self._files().items()):
            first = start.get(topic, {}).get(str(partition), min(f[0] for f in files))
            until = end.get(topic, {}).get(str(partition), first)
            stretches += [Stretch(topic, partition, first, until, path) for low, high, path in sorted(files) if low < until and high >= first]
        return stretches

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        wanted = (ds.field("offset") >= partition.first) & (ds.field("offset") < partition.end)
        columns = ["key", "value", "offset", "timestamp"]
        file = ds.dataset(partition.file, filesystem=system, format="parquet")
        # read ahead by one batch only: values are long texts, and many tasks share a machine
        for batch in file.to_batches(columns=columns, filter=wanted, batch_size=2_000, batch_readahead=1, fragment_readahead=1, use_threads=False):
            if len(batch):
                n = len(batch)
                arrays = {c: batch.column(c) for c in columns} | {
                    "topic": pa.array([partition.topic] * n), "partition": pa.array([partition.partition] * n, pa.int32()),
                    "timestamp": batch.column("timestamp").cast(pa.timestamp("us", "UTC")),
                }
                yield pa.RecordBatch.from_pydict({name: arrays[name] for name in ("key", "value", "topic", "partition", "offset", "timestamp")})


class TopicLog(DataSource):
    @classmethod
    def name(cls) -> str:
        return "topic-log"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> TopicLogReader:
        o = self.options
        path = o["kafka.bootstrap.servers"]
        return TopicLogReader(path if "://" in path or path.startswith("file:") else f"file://{path}", o["subscribe"].split(","), o.get("startingOffsets", "latest"))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(TopicLog)
