"""Mined negatives against a search of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corescope.llm import hard_negatives
from corescope.sources.tables import load_table

ROWS = "vec_id long, embedding array<double>, label int, id int, score string"


def plain(rows, is_anchor):
    """Rows of ``mine`` by comparing each anchor with every row."""
    sound = [
        (i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
        if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    vectors, out = np.array([v + [0] * (max(map(len, (w for _, w, _ in sound))) - len(v)) for _, v, _ in sound], dtype=object), []
    for k, (anchor, v, label) in enumerate(sound):
        if not is_anchor(anchor):
            continue
        scores = vectors @ vectors[k]
        others = sorted((-s, i, other) for s, (i, w, other) in zip(scores, sound) if i != anchor and len(w) == len(v))
        for score, positive, _ in [o for o in others if o[2] == label][:5]:
            fit = [(-s, i) for s, i, other in others if other != label and -80 * score <= -100 * s <= -100 * score][:5]
            out += [(anchor, positive, rank, i, -score, s) for rank, (s, i) in enumerate(fit, 1)]
    return sorted(out)


def mined(spark, rows, every):
    found = hard_negatives.mine(rows if hasattr(rows, "columns") else spark.createDataFrame(rows, ROWS), F.col("id") % every == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("part, block, leaf", [(20_000, 4096, 256), (150, 20, 16)])
def test_equals_all_pairs(spark, data_root, monkeypatch, part, block, leaf):
    for name, value in (("PART", part), ("BLOCK", block), ("LEAF", leaf)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = load_table(spark, f"{data_root}/sf0.01", "embeddings").select("vec_id", "embedding", "label")
    want = plain(rows.collect(), lambda i: i % 10 == 0)
    assert len(want) > 100
    assert mined(spark, rows, 10) == want


def test_clusters_copies_and_odd_rows(spark, monkeypatch):
    """Made-up vectors: tight groups across labels, many copies, odd lengths, and rows that take no part."""
    for name, value in (("LEAF", 8), ("PART", 100), ("SAMPLE", 40), ("POINTS", 6)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, [c + rng.gauss(0, 0.05) for c in centres[i % 12]], rng.randrange(3), 1, "x") for i in range(600)]
    rows += [(i, centres[0], i % 3, 1, "x") for i in range(600, 900)]
    rows += [(900 + i, [float(i), 5.0], i % 2, 1, "x") for i in range(20)]
    rows += [(1000, None, 1, 1, "x"), (1010, [], 1, 1, "x"), (1020, [1.0, None], 1, 1, "x"), (1030, [math.nan, 1.0], 1, 1, "x"),
             (1040, [math.inf, 1.0], 1, 1, "x"), (1050, [1.0, 2.0], None, 1, "x"), (None, [1.0, 2.0], 1, 1, "x"), (1060, [0.0] * 8, 1, 1, "x"), (1070, [-3.0, 0.0], 1, 1, "x")]
    want = plain(rows, lambda i: i % 10 == 0)
    assert len(want) > 500
    assert mined(spark, rows, 10) == want
    assert mined(spark, rows + rows[:50], 10) == want  # repeated rows
    assert mined(spark, [], 10) == []


def test_subtrees_are_passed_over():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16)) * 400
    x = np.floor(np.repeat(centres, 200, axis=0) + rng.normal(size=(4000, 16)))
    space = hard_negatives.Space(float((x * x).sum(axis=1).max()))
    tree = hard_negatives.Tree.build(space, x, np.arange(len(x)))
    near = x[:1] @ x[:1].T * 0.99
    met = tree.split.met(space, x[:1], near[0], np.array([np.inf]))
    assert met.any() and met.mean() < 0.5
