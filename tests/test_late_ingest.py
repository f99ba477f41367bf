"""Ingest from a bus whose partitions are caught up with one after the other,
in several batches and over a restart, keeps every record exactly once."""

import pytest
from corescope.sources import bus
from corescope.sources import feed as fd
from corescope.sources.tables import load_table, table_path
from corescope.streaming import ingest
from corescope.streaming.sinks import run_to_completion
from tests.helpers import close, spark_rows


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def halves(spark, base, tmp_path_factory):
    """The even partitions, then the odd ones with some even records replayed; each in two files."""
    feed = fd.read_feed(spark, table_path(base, "telemetry_feed")).cache()
    even = feed.where("partition % 2 = 0")
    odd = feed.where("partition % 2 = 1").unionByName(even.where("offset % 5 = 0"))
    assert even.count() and odd.count()

    def start(folder):
        path = str(tmp_path_factory.mktemp(folder))
        return path, lambda rows: rows.repartition(2).write.mode("append").parquet(path)

    return start, even, odd


def same(a, b, cols):
    assert close(spark_rows(a, cols), spark_rows(b, cols))


def test_dedup_passes_late_records(spark, halves, tmp_path):
    start, even, odd = halves
    path, add = start("bus")
    for rows in (even, odd):
        add(rows)
        run_to_completion(ingest.start_stream_dedup(spark, path, f"{tmp_path}/out", f"{tmp_path}/checkpoint", max_files=1))
    columns = [f.name for f in fd.ENVELOPE_SCHEMA]
    same(spark.read.parquet(f"{tmp_path}/out"), fd.distinct_records(even.unionByName(odd)), columns)


def test_printing_shows_every_row(spark, base, halves, tmp_path, capsys):
    start, even, _ = halves
    path, add = start("bus")
    add(even)
    tables = {"sessions": f"{tmp_path}/sessions"}
    work = [f"{tmp_path}/{name}" for name in ("quarantine", "accounting", "checkpoint")]
    ingest_job = ingest.start_fanout_ingest(spark, path, tables, *work, load_table(spark, base, "app_ports"), test=True)
    run_to_completion(ingest_job)
    shown = capsys.readouterr().out.splitlines()
    assert len(shown) == fd.decode_route(even, "sessions").count()
