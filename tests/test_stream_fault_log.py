"""The continuous fault log over two runs that resume one another equals the one built in batch."""

from pyspark.sql import functions as F

from corescope.plans import streams, telemetry
from corescope.sources.tables import table_path
from tests.helpers import close, spark_rows

COLUMNS = ["ts", "node", "source", "kind", "severity", "signature"]


def test_equals_batch_after_a_restart(spark, data_root, tmp_path):
    stored, base = f"{data_root}/sf0.01", str(tmp_path / "tables")
    for name in ("alarm_rules", "service_levels"):
        spark.read.parquet(table_path(stored, name)).write.parquet(table_path(base, name))
    halves = {"telemetry_feed": F.col("timestamp") < "2026-11-02 12:00:00", "syslog_lines": F.xxhash64("line") % 2 == 0}
    for first in (True, False):
        for name, half in halves.items():
            rows = spark.read.parquet(table_path(stored, name)).where(half if first else ~half)
            rows.orderBy(rows.columns[3] if name == "telemetry_feed" else rows.columns[0]).coalesce(1).write.mode("append").parquet(table_path(base, name))
        got = streams.update_fault_log(spark, base, str(tmp_path / "work"), complete=not first)
        assert got.where("kind != 'threshold'").count() > 0
    want = telemetry.fault_log(spark, stored)
    assert {r.kind for r in want.select("kind").distinct().collect()} == {"threshold", "service", "application", "system"}
    assert close(spark_rows(got, COLUMNS), spark_rows(want, COLUMNS))
    value = F.col("detail").cast("double")
    assert close(*[spark_rows(rows.where("kind = 'threshold'").select(value.alias("v")), ["v"]) for rows in (got, want)])
