import random

import pytest
from pyspark.sql import functions as F

from corescope.llm import mixing


def plain_targets(sizes):
    """Share by weight, cut at three times the size, share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s and s.encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, open_, left = dict.fromkeys(order, 0.0), set(order), float(sum(sizes.values()))
    while open_ and left > 1e-9:
        total = sum(weight[s] for s in open_)
        share, left = left / total, 0.0
        for s in list(open_):
            target[s] += share * weight[s]
            if target[s] >= 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                open_.discard(s)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 1000, None: 5, "é": 70, "Z": 0}, {"x": 1, "y": 1, "z": 1000, "w": 30}, {"a": 0, None: 0}, {"a": 7},
])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: (r.source_size, r.target) for r in mixing.source_targets(rows).collect()}
    want = plain_targets(sizes)
    assert {s: v[0] for s, v in got.items()} == sizes
    assert {s: v[1] for s, v in got.items()} == pytest.approx(want)


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("w" * rng.randrange(1, 300)), f"s{min(rng.randrange(12), 5)}", 0) for i in range(3000)]
    rows += [(5000, None, "s1", 1), (5001, " \n", None, 1), (None, "a b", None, 1), (7, "a b", "s0", 1), (7, "a b", "s0", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    got = sorted(map(tuple, mixing.mix(docs).collect()), key=str)
    assert got == sorted(map(tuple, mixing.mix(docs.repartition(3)).collect()), key=str)
    assert sorted((r[0], r[1]) for r in got if r[0] is not None) == sorted((r[0], len((r[1] or "").split())) for r in rows if r[0] is not None)
    for source_size in {r[2] for r in got}:
        own = [r for r in got if r[2] == source_size]
        assert abs(sum(r[4] for r in own) - own[0][3]) <= max(r[1] for r in own)
        assert all(r[1] == 0 == r[4] or r[4] % r[1] == 0 and r[4] // r[1] - int(own[0][3] / source_size) in (0, 1) and r[4] <= 3 * r[1] for r in own)


def test_equal_rows_meet_in_small_groups(spark, monkeypatch):
    rounds, round_groups = [], mixing._round_groups
    monkeypatch.setattr(mixing, "_round_groups", lambda *args: rounds.append(round_groups(*args)) or rounds[-1])
    rows = [(None, "a b c", "s")] * 3000 + [(7, "a b c", "s")] * 3000 + [(i, "a b", "t") for i in range(5000)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((str(r.doc_id), r.size) for r in got) == sorted((str(i), len(text.split())) for i, text, _ in rows)
    assert max(groups.agg(F.max(F.size("done"))).first()[0] for groups in rounds) < 3 * mixing.GROUP


def test_no_rows(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_large_documents_are_made_up_for(spark):
    """Sources whose words lie mostly in a few documents still come within one small document of their target."""
    rng = random.Random(8)
    rows = [(i, "w " * size, f"s{i % 4}") for i, size in enumerate([9000, 7000, 5000, 3000] * 4 + [rng.randrange(1, 60) for _ in range(6000)])]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows)
    for source_size, target in {(r.source_size, r.target) for r in got}:
        assert abs(sum(r.taken for r in got if r.source_size == source_size) - target) <= 60
