"""What subscribers suffered during incidents.

Periods of incidents overlap, and a long one covers most of the sessions. Sessions are
therefore not joined to periods but counted: those of a period are all up to its end less
all before its start.

A subscriber counts once in a period however many breached sessions it had. That is the session
which has no earlier one in the period: its predecessor lies before the start. Predecessors
are looked up in blocks of 1, 2, 4, ... seconds, a few of which make up all time before a start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corescope.operators.ordered import counted_up_to, previous_in_order

#: Bits of the seconds since 1970 that periods and sessions may have.
SECOND_BITS = 36


def root_periods(causes: DataFrame, incidents: DataFrame) -> DataFrame:
    """``root_incident_id, node, kind, from_ts, to_ts, incidents`` of each root incident: from the first to
    the last fault of all incidents it explains."""
    spans = incidents.select("incident_id", "first_ts", "last_ts")
    roots = incidents.select(F.col("incident_id").alias("root_incident_id"), "node", "kind", "first_ts", "last_ts")
    named = causes.select("incident_id", "root_incident_id").join(spans, "incident_id").groupBy("root_incident_id").agg(
        F.min("first_ts").alias("first"), F.max("last_ts").alias("last"), F.count("*").alias("incidents")
    )
    return named.join(roots, "root_incident_id").select(
        "root_incident_id", "node", "kind", F.least("first", "first_ts").alias("from_ts"), F.greatest("last", "last_ts").alias("to_ts"), "incidents"
    )


def _just_before(ts: str):
    return F.timestamp_micros(F.unix_micros(ts) - 1)


def _subscribers(breached: DataFrame, periods: DataFrame) -> DataFrame:
    """``id, subscribers``: how many subscribers have a breached session in each of ``periods(id, from_ts, to_ts)``."""
    times = breached.where("imsi is not null").select(F.regexp_replace("imsi", "^imsi-", "").alias("imsi"), "timestamp").distinct()
    times = previous_in_order(times, ["imsi"], ["timestamp"], ["timestamp"]).withColumn("one", F.lit(1))
    # a block (level, number) holds 2 ** level seconds; all time before a second is one block for each bit set in it
    second, levels = F.floor(F.unix_micros("prev_timestamp") / 1_000_000), F.sequence(F.lit(0), F.lit(SECOND_BITS - 1))
    bit = lambda value, level: F.expr(f"shiftright({value}, {level}) & 1")
    first = times.where("prev_timestamp is null").select(F.lit(-1).alias("level"), F.lit(0).cast("long").alias("number"), "timestamp", "one")
    later = times.where("prev_timestamp is not null").withColumn("second", second)
    inside = later.withColumn("level", F.explode(levels)).where(bit("second", "level") == 0)
    inside = inside.select("level", F.expr("shiftright(second, level)").alias("number"), "timestamp", "one")
    starts = periods.withColumn("second", F.floor(F.unix_micros("from_ts") / 1_000_000))
    blocks = starts.withColumn("level", F.explode(levels)).where(bit("second", "level") == 1)
    blocks = blocks.select("id", "level", (F.expr("shiftright(second, level)") - 1).alias("number"), F.col("to_ts").alias("timestamp"))
    always = periods.select("id", F.lit(-1).alias("level"), F.lit(0).cast("long").alias("number"), F.col("to_ts").alias("timestamp"))
    counted = counted_up_to(first.unionByName(inside), blocks.unionByName(always), ["level", "number"], "timestamp", ["one"])
    close = starts.join(later, "second").where("prev_timestamp < from_ts and timestamp <= to_ts").select("id", F.lit(1).cast("long").alias("n"))
    before = counted_up_to(times, periods.select("id", _just_before("from_ts").alias("timestamp")), [], "timestamp", ["one"])
    parts = counted.select("id", F.col("up_to_one").alias("n")).unionByName(close).unionByName(before.select("id", (-F.col("up_to_one")).alias("n")))
    return parts.groupBy("id").agg(F.sum("n").alias("subscribers"))


def fault_impact(periods: DataFrame, sla_rows: DataFrame) -> DataFrame:
    """``periods`` of root incidents with the sessions, breached sessions and suffering subscribers in each,
    start and end included. ``sla_rows`` are sessions with ``timestamp, imsi, breached``."""
    rows = sla_rows.select("timestamp", "imsi", F.lit(1).alias("sessions"), F.coalesce(F.col("breached"), F.lit(False)).cast("int").alias("breached_sessions"))
    spans = periods.select(F.col("root_incident_id").alias("id"), "from_ts", "to_ts")
    edges = spans.select("id", F.explode(F.array(
        F.struct(F.col("to_ts").alias("timestamp"), F.lit(1).alias("sign")), F.struct(_just_before("from_ts").alias("timestamp"), F.lit(-1).alias("sign")),
    )).alias("edge")).select("id", "edge.*")
    names = ["sessions", "breached_sessions"]
    totals = counted_up_to(rows.where("timestamp is not null"), edges, [], "timestamp", names).groupBy("id").agg(
        *[F.sum(F.col("sign") * F.col("up_to_" + n)).alias(n) for n in names]
    )
    suffering = _subscribers(rows.where("breached_sessions = 1 and timestamp is not null"), spans)
    return periods.join(totals, periods["root_incident_id"] == totals["id"]).drop("id").join(
        suffering, periods["root_incident_id"] == suffering["id"]
    ).select("root_incident_id", "node", "kind", "from_ts", "to_ts", "incidents", *names, "subscribers")
