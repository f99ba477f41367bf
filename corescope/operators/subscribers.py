"""What is known about each subscriber, over all kinds of records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corescope.operators.ordered import numbered_in_order
from corescope.operators.sessions import bare_imsi


def subscriber_trace(sessions: DataFrame, tunnels: DataFrame, attributed: DataFrame, parsed_nf: DataFrame) -> DataFrame:
    """Each subscriber's sessions, tunnel signalling, flows and log lines that
    name them, numbered from 1 in time order. A record counts once for a
    subscriber, however it leads to them."""
    record = ["topic", "partition", "offset"]
    named = F.regexp_extract_all(F.col("message"), F.lit(r"imsi-(\d+)"))

    def rows(df: DataFrame, source: str, ts: str, imsi=None) -> DataFrame:
        found = bare_imsi(F.col("imsi")) if imsi is None else imsi
        return df.select(found.alias("imsi"), F.col(ts).alias("ts"), F.lit(source).alias("source"), *record)

    parts = [
        rows(sessions, "session", "timestamp"), rows(tunnels, "tunnel", "timestamp"), rows(attributed, "flow", "first_seen"),
        rows(parsed_nf, "log", "log_time", F.explode(F.array_distinct(named))),
    ]
    trace = reduce(DataFrame.unionByName, parts).where("imsi is not null and ts is not null").dropDuplicates(["imsi", *record])
    numbered = numbered_in_order(trace, ["imsi"], ["ts", *record], "seq")
    return numbered.select("imsi", F.col("seq").cast("long").alias("seq"), "ts", "source", *record)
