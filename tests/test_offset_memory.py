"""The memory of ingested records against a plain set of their keys."""

import random

from corescope.sources.feed import RECORD_KEY
from corescope.streaming import offsets

SCHEMA = "topic string, partition int, offset long, value string"


def batch(spark, keys):
    return spark.createDataFrame([(*k, f"v{k[2]}") for k in keys], SCHEMA)


def test_equals_a_set_of_keys(spark, tmp_path, monkeypatch):
    """Made-up batches out of order, with replays, gaps and a batch that is repeated after a failure."""
    monkeypatch.setattr(offsets, "BLOCK_BITS", 3)
    rng, seen, memory = random.Random(1), set(), str(tmp_path)
    for batch_id in range(6):
        keys = [(rng.choice("ab"), rng.randrange(2), rng.randrange(60)) for _ in range(50)]
        for _ in range(2 if batch_id == 3 else 1):
            new = offsets.unseen(batch(spark, keys), memory, batch_id)
            got = [tuple(r) for r in new.collect()]
            assert sorted(got) == sorted((*k, f"v{k[2]}") for k in set(keys) - seen)
            offsets.remember(new, memory, batch_id)
        seen |= set(keys)
        ranges = offsets.remembered(spark, memory, batch_id + 1).collect()
        held = [(r.topic, r.partition, o) for r in ranges for o in range(r.first, r.last + 1)]
        assert len(held) == len(set(held)) and set(held) == seen
        assert len(ranges) == sum((t, p, o - 1) not in seen for t, p, o in seen)


def test_reruns_are_remembered(spark, tmp_path):
    offsets.remember_rerun(batch(spark, [("a", 0, 1), ("a", 0, 2)]), str(tmp_path), "day")
    new = offsets.unseen(batch(spark, [("a", 0, 1), ("a", 0, 3)]), str(tmp_path), 0)
    assert [r.offset for r in new.collect()] == [3]


def test_a_hundred_batches_in_order_leave_one_range(spark, tmp_path):
    for batch_id in range(100):
        new = spark.range(batch_id * 10, batch_id * 10 + 10, 1, 1).selectExpr("'a' as topic", "0 as partition", "id as offset")
        assert new.columns == RECORD_KEY
        offsets.remember(new, str(tmp_path), batch_id)
    assert [tuple(r) for r in offsets.remembered(spark, str(tmp_path), 100).collect()] == [("a", 0, 0, 999)]
    assert len([f for f in tmp_path.rglob("*.parquet")]) <= 2
