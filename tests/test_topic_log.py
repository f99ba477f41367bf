"""Subscriptions to archived topics, over several runs that resume one another."""

from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from corescope.sources import broker, topic_log
from corescope.sources.feed import ENVELOPE_SCHEMA
from corescope.streaming.sinks import run_to_completion

AT = datetime(2026, 11, 2, tzinfo=timezone.utc)


def records(topic, partition, offsets):
    """Made-up records: texts with spaces and other alphabets, empty and null ones."""
    return [(topic, partition, o, AT, [None, "", "k"][o % 3], [" ä\n", None, "", "\u4e2d{"][o % 4]) for o in offsets]


@pytest.fixture
def log(spark, tmp_path):
    topic_log.register(spark)
    path = f"{tmp_path}/log"

    def add(*rows):
        topic_log.archive(spark.createDataFrame([r for some in rows for r in some], ENVELOPE_SCHEMA), path)

    def read(name="job", **options):
        stream = broker.subscribe(spark, path, ["nf-logs", "ip-flows"], source="topic-log", **options)
        writer = stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/{name}-checkpoint")
        run_to_completion(writer.trigger(availableNow=True).start(f"{tmp_path}/{name}"))
        rows = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{tmp_path}/{name}").collect()
        return sorted((r.topic, r.partition, r.offset, r.timestamp.astimezone(timezone.utc), r.key, r.value) for r in rows)

    return add, read


def test_runs_resume_each_partition(log, monkeypatch):
    monkeypatch.setattr(topic_log, "SPLIT", 4)
    add, read = log
    first = [*records("nf-logs", 0, range(5, 15)), *records("nf-logs", 1, [3, 9])]
    add(first, records("nf-logs-retry", 0, range(3)), records("debug", 0, range(3)))
    assert read() == sorted(first, key=lambda r: r[:3])
    assert read() == sorted(first, key=lambda r: r[:3])
    more = [*records("nf-logs", 1, range(10, 13)), *records("nf-logs", 2, range(2)), *records("ip-flows", 0, range(7))]
    add(more)
    assert read() == read("once") == sorted(first + more, key=lambda r: r[:3])


def test_starting_points(log):
    add, read = log
    add(records("nf-logs", 0, range(10)), records("nf-logs", 1, range(10)))
    assert read("latest", starting="latest") == []
    got = read("stated", starting='{"nf-logs": {"0": 7, "1": -1}}')
    assert [r[1:3] for r in got] == [(0, 7), (0, 8), (0, 9)]
    add(records("nf-logs", 1, [10]))
    assert [r[1:3] for r in read("latest", starting="latest")] == [(1, 10)]


def test_far_apart_offsets_need_few_tasks(log, tmp_path):
    add, read = log
    rows = records("nf-logs", 0, [0, 1, 10**12, 10**12 + 1])
    add(rows)
    reader = topic_log.TopicLogReader(f"file://{tmp_path}/log", ["nf-logs"], "earliest")
    assert len(reader.partitions(reader.initialOffset(), {"nf-logs": {"0": 2 * 10**6}})) == 1
    assert len(reader.partitions(reader.initialOffset(), reader.latestOffset())) <= 2
    assert read() == rows


def test_files_stay_small(log, tmp_path, monkeypatch):
    monkeypatch.setattr(topic_log, "SPLIT", 4)
    add, read = log
    rows = records("nf-logs", 0, range(0, 90, 3))
    add(rows)
    files = list((tmp_path / "log").rglob("*.parquet"))
    assert all(pq.ParquetFile(f).metadata.num_rows <= 4 for f in files)
    assert read() == rows
