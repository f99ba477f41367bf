import math

import numpy as np
import pytest

from corescope.llm import embedding_graph as eg
from tests.llm.plain import components_of_all_pairs

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def cosine(a, b):
    a, b = np.float64(np.float32(a)), np.float64(np.float32(b))
    return a @ b / math.sqrt(a @ a) / math.sqrt(b @ b)


def expected(rows):
    def sound(row):
        vector = row[1]
        return row[2] is not None and vector is not None and all(v is not None and math.isfinite(v) for v in vector) and any(vector)

    good = {row[0]: row for row in rows if sound(row)}

    def linked(a, b):
        a, b = good[a], good[b]
        return a[2] == b[2] and len(a[1]) == len(b[1]) and cosine(a[1], b[1]) >= eg.MIN_COSINE

    component = components_of_all_pairs(sorted(good), linked)
    count = {i: sum(linked(i, j) for j in good if i != j) for i in good}
    return sorted((r[0], count.get(r[0], 0), component.get(r[0], r[0])) for r in rows)


def some_rows(n, dims, seed):
    """Random vectors, a third of them near copies of a few others."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dims))
    for i in range(0, n, 3):
        x[i] = x[i % 15 + 1] + rng.normal(size=dims) * rng.choice([0, 0.1, 0.3])
    return [(int(i) * 3 + 5, [float(v) for v in row], int(i % 2), "x") for i, row in enumerate(x)]


@pytest.mark.parametrize("region, block", [(20_000, 2048), (60, 16)])
def test_matches_all_pairs(spark, monkeypatch, region, block):
    monkeypatch.setattr(eg, "BLOCK", block)
    rows = some_rows(400, 16, 1) + [
        (1, None, 1, "x"), (2, [0.0] * 16, 1, "x"), (3, [1.0, None], 1, "x"), (4, [math.nan, 1.0], 1, "x"), (6, [], 1, "x"),
        (7, [1.0, 2.0], None, "x"), (9, [1.0, 2.0], 5, "x"), (10, [2.0, 4.0], 5, "x"), (12, [1e30, 2e30], 5, None), (13, [math.inf, 1.0], 5, None),
    ]
    got = eg.near_duplicates(spark.createDataFrame(rows, SCHEMA), region).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == expected(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_graph_finds_links_of_a_large_region():
    x = np.array([r[1] for r in some_rows(3000, 24, 2)])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    truth = np.argwhere(np.triu(x @ x.T >= eg.MIN_COSINE, 1)).tolist()
    links = eg.region_links(x).tolist()
    assert len(links) < len(x)
    want, got = (components_of_all_pairs(range(len(x)), None, pairs) for pairs in (truth, links))
    assert all(want[a] == want[b] for a, b in links)
    assert sum(got[a] == got[b] for a, b in truth) >= 0.99 * len(truth)


@pytest.mark.parametrize("n", [1, 2, 30, 200])
def test_small_regions_are_searched_too(monkeypatch, n):
    x = np.array([r[1] for r in some_rows(200, 16, 5)[:n]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    searched, search = [], eg.greedy_search
    monkeypatch.setattr(eg, "greedy_search", lambda *args: searched.append(search(*args)) or searched[-1])
    want = components_of_all_pairs(range(n), None, np.argwhere(np.triu(x @ x.T >= eg.MIN_COSINE, 1)).tolist())
    got = dict(eg.region_links(x).tolist())
    assert searched and all(want.get(i, i) == got.get(i, i) for i in range(n))


@pytest.mark.parametrize("seed", range(4))
def test_dense_groups_are_linked(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(3000, 32))
    first, across = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
    free = np.setdiff1d(np.arange(len(x)), np.linspace(0, len(x) - 1, eg.AUDITED).astype(int))
    group = rng.permutation(free)[:200]
    x[group[:100]] = first + 0.01 * rng.normal(size=(100, 32))
    x[group[100:]] = 0.95 * first + math.sqrt(1 - 0.95**2) * across + 0.01 * rng.normal(size=(100, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    component = dict(eg.region_links(x).tolist())
    assert len({component.get(i, i) for i in group.tolist()}) == 1


def test_links_meet_in_a_region(spark):
    """Isolated pairs near the limit of the range, in a label of many regions."""
    rng = np.random.default_rng(4)
    x, aside = rng.normal(size=(2, 4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    y = 0.935 * x + math.sqrt(1 - 0.935**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(i, 1, 64, v) for i, v in enumerate(np.stack([x, y], axis=1).reshape(-1, 64).tolist())]
    placed = eg._regions(spark.createDataFrame(rows, "id long, label long, dims int, vector array<double>"), 40)
    regions = {}
    for r in placed.select("id", "region", "low", "high").collect():
        regions.setdefault(r.id, set()).add((r.region, r.low, r.high))
    assert sum(bool(regions[i] & regions[i + 1]) for i in range(0, len(rows), 2)) >= 0.98 * len(x)


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, [1.0, 0.0], 1, "x")] * 2 + [(None, [1.0, 0.0], 1, "x")]
    got = eg.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, got)) == sorted(map(str, eg.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert [(r.n_links, r.component_id) for r in got if r.vec_id == 1] == [(1, 1)] * 2
    assert eg.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
