"""Merging small files changes no row, also when a run is cut off between any two renames."""

from datetime import datetime, timedelta, timezone

import pytest

from corescope.streaming import compaction
from corescope.streaming.sinks import write_batch

START = datetime(2026, 11, 2, 20, tzinfo=timezone.utc)


def write(spark, table, batch_id):
    """A made-up batch over two days and rows without a day, some of them repeated."""
    rows = [(i % 7, None if i % 5 == 0 else START + timedelta(hours=i), [None, "x"][i % 2]) for i in range(batch_id, batch_id + 12)]
    write_batch(spark.createDataFrame(rows, "offset long, timestamp timestamp, text string").repartition(2), table, batch_id)


def rows_of(spark, table):
    return sorted(map(str, spark.read.parquet(table).drop("batch_id").collect()))


@pytest.fixture
def table(spark, tmp_path):
    path = f"{tmp_path}/table"
    for batch_id in range(3):
        write(spark, path, batch_id)
    return path


def test_rows_stay_and_a_second_run_changes_nothing(spark, table):
    before = rows_of(spark, table)
    counts = {r.day: r for r in compaction.compact(spark, table).collect()}
    assert len(counts) == 3 and None in counts
    assert all(r.files_before > r.files_after == 1 for r in counts.values()) and sum(r.rows for r in counts.values()) == len(before)
    assert rows_of(spark, table) == before
    again = compaction.compact(spark, table).collect()
    assert all(r.files_before == r.files_after == 1 for r in again) and rows_of(spark, table) == before
    write(spark, table, 3)
    after = rows_of(spark, table)
    compaction.compact(spark, table)
    assert rows_of(spark, table) == after and len(after) == len(before) + 12


def test_files_are_counted_without_opening_them(spark, table, tmp_path):
    # Made up for the test: a data file that no Parquet reader can open.
    broken = tmp_path / "table/day=2026-11-09/batch_id=7/part-0.parquet"
    broken.parent.mkdir(parents=True)
    broken.write_text("no rows")
    files = {(r.folder, r.batch, r.bytes) for r in compaction._files(spark, table).collect()}
    assert files == {(p.parts[-3], p.parts[-2], p.stat().st_size) for p in tmp_path.glob("table/*/*/*.parquet")}


def test_batch_that_is_written_again_replaces_its_rows(spark, table):
    before = rows_of(spark, table)
    compaction.compact(spark, table, running_batch=2)
    write(spark, table, 2)
    assert rows_of(spark, table) == before


def test_interrupted_runs_are_finished(spark, table, monkeypatch):
    before, move = rows_of(spark, table), compaction.Folder.move
    for steps in range(1, 30):
        left = [steps]

        def cut_off(self, old, new):
            left[0] -= 1
            if left[0] < 0:
                raise KeyboardInterrupt
            move(self, old, new)

        monkeypatch.setattr(compaction.Folder, "move", cut_off)
        try:
            compaction.compact(spark, table)
            break
        except KeyboardInterrupt:
            monkeypatch.setattr(compaction.Folder, "move", move)
            compaction.finish_swaps(spark, table)
            assert rows_of(spark, table) == before
            write(spark, table, 2 + steps)
            before = rows_of(spark, table)
    assert steps > 5
    assert rows_of(spark, table) == before
