"""Continuous ingest of one route keeps decoded rows, not the text they came from."""

from datetime import datetime, timezone

from corescope.sources import feed
from corescope.streaming import ingest


def test_values_are_parsed_before_records_are_compared(spark, tmp_path, monkeypatch):
    # made-up records: a session, its replay, and a broken value
    at = datetime(2026, 11, 2, tzinfo=timezone.utc)
    session = '{"timestamp": 1793577600.5, "imsi": "001010000000001", "service": "Video", "response_code": 200, "response_time": 0.2}'
    rows = [("ue-sessions", 0, 1, at, None, session), ("ue-sessions", 0, 1, at, None, session), ("ue-sessions", 0, 2, at, None, "{bad")]
    spark.createDataFrame(rows, feed.ENVELOPE_SCHEMA).write.parquet(f"{tmp_path}/bus")
    compared, unseen = [], ingest.offsets.unseen
    monkeypatch.setattr(ingest.offsets, "unseen", lambda batch, *where: compared.append(batch.columns) or unseen(batch, *where))
    table, quarantine = f"{tmp_path}/table", f"{tmp_path}/quarantine"
    ingest.run_route_ingest(spark, f"{tmp_path}/bus", "sessions", table, quarantine, f"{tmp_path}/checkpoint")
    assert compared and all("value" not in columns for columns in compared)
    assert [(r.offset, r.imsi, r.code) for r in spark.read.parquet(table).collect()] == [(1, "001010000000001", 200)]
    assert [(r.offset, r.value) for r in spark.read.parquet(quarantine).collect()] == [(2, "{bad")]
