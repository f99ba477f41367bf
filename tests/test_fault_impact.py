"""Impact of incidents against a comparison of every session with every period."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from corescope.operators import impact

START = datetime(2026, 11, 2, tzinfo=timezone.utc)


def at(seconds):
    return START + timedelta(seconds=seconds)


def test_equals_all_pairs(spark):
    """Made-up periods, short, long and overlapping, with sessions exactly on their ends and several in one second."""
    rng = random.Random(2)
    periods = [(str(i), "amf", "service", at(a), at(a + d), 1) for i, (a, d) in enumerate(
        [(0, 90_000), (10, 0), (3600, 7200), (100_000, 5), (-50, 20)] + [(rng.randrange(80_000) + rng.random(), rng.choice([0.5, 60, 30_000])) for _ in range(40)]
    )]
    moments = [p[3] for p in periods] + [p[4] for p in periods] + [at(rng.uniform(0, 90_000)) for _ in range(400)]
    moments += [m + timedelta(microseconds=k) for m in moments[:40] for k in (-1, 1, 300_000)]
    sessions = [(m, rng.choice(["1", "imsi-1", "2", "3", "4", None]), rng.choice([True, True, False, None])) for m in moments]
    got = impact.fault_impact(
        spark.createDataFrame(periods, "root_incident_id string, node string, kind string, from_ts timestamp, to_ts timestamp, incidents long"),
        spark.createDataFrame(sessions, "timestamp timestamp, imsi string, breached boolean"),
    )
    want = []
    for name, _, _, first, last, _ in periods:
        inside = [s for s in sessions if first <= s[0] <= last]
        bad = [s for s in inside if s[2]]
        want.append((name, len(inside), len(bad), len({s[1].removeprefix("imsi-") for s in bad if s[1]})))
    assert sorted(map(tuple, got.select("root_incident_id", "sessions", "breached_sessions", "subscribers").collect())) == sorted(want)


def test_periods_cover_all_that_a_root_explains(spark):
    incidents = [("a", "mongodb", "system", at(50), at(60)), ("b", "udr", "application", at(0), at(55)), ("c", "amf", "service", at(40), at(900)), ("d", "upf", "threshold", at(5), at(6))]
    causes = [("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")]
    found = impact.root_periods(
        spark.createDataFrame(causes, "incident_id string, root_incident_id string"),
        spark.createDataFrame(incidents, "incident_id string, node string, kind string, first_ts timestamp, last_ts timestamp"),
    )
    seconds = [(F.unix_timestamp(c) - int(START.timestamp())).alias(c) for c in ("from_ts", "to_ts")]
    assert sorted(map(tuple, found.select("root_incident_id", "node", *seconds, "incidents").collect())) == [("a", "mongodb", 0, 900, 3), ("d", "upf", 5, 6, 1)]
