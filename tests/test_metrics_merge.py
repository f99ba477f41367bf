"""Merging samples into the metrics table computes them once and keeps the record that arrived last."""

from datetime import datetime, timezone

from corescope.plans.telemetry import merge_metrics_table
from corescope.sources import feed as fd

SCHEMA = (
    "topic string, partition int, offset bigint, machine_name string, container_name string, timestamp timestamp, "
    + ", ".join(f"{c} bigint" for c in fd.METRIC_COLUMNS[6:]) + ", bus_ts timestamp"
)


def at(day, second=0):
    return datetime(2026, 11, day, 12, 0, second, tzinfo=timezone.utc)


def sample(offset, machine, container, time, arrived):
    """A made-up sample whose CPU counter is its offset."""
    return ("container-metrics", 0, offset, machine, container, time, offset, *[None] * 7, arrived)


def stored(spark, table):
    rows = spark.read.parquet(table).collect()
    return {(r.machine_name, r.container_name, str(r.day)): r.cpu_usage for r in rows}, len(rows)


def test_updates_are_computed_once_and_the_latest_record_wins(spark, tmp_path):
    table, computed = f"{tmp_path}/metrics", spark.sparkContext.accumulator(0)

    def updates(*rows):
        def count(row):
            computed.add(1)
            return row

        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(count), SCHEMA)

    merge_metrics_table(spark, updates(
        sample(1, "a", "upf", at(2), at(2, 5)), sample(2, "a", "upf", at(2), at(2, 9)), sample(2, "a", "upf", at(2), at(2, 9)),
        sample(3, None, None, at(2), at(2, 1)), sample(4, None, None, at(2), at(2, 1)), sample(5, "a", "upf", at(3), at(3)),
    ), table)
    assert computed.value == 6
    assert stored(spark, table) == ({("a", "upf", "2026-11-02"): 2, (None, None, "2026-11-02"): 4, ("a", "upf", "2026-11-03"): 5}, 3)

    merge_metrics_table(spark, updates(sample(6, "a", "upf", at(2), at(2, 7)), sample(7, None, None, at(2), at(2, 8))), table)
    assert computed.value == 8
    assert stored(spark, table) == ({("a", "upf", "2026-11-02"): 2, (None, None, "2026-11-02"): 7, ("a", "upf", "2026-11-03"): 5}, 3)

    merge_metrics_table(spark, updates(), table)
    assert stored(spark, table)[1] == 3
