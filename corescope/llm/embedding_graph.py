"""Near-duplicate vectors through a proximity graph.

Vectors of one label are dealt to regions small enough for one task, each to as many
as links at the limit of the range need to meet in one; some vectors, compared with
their whole label, tell how many that is. In a region
a flat graph is built on overlapping shards: every vector keeps a pruned list of
near and well spread neighbours in each of its shards, and the lists are united.
Greedy searches from the vector itself and the shards' medoids then look up every
vector. Where all that was found lies in range, the vector is compared with its
whole region. If a brute-force audit of some vectors shows that links were missed,
the search is repeated with wider beams, and at last all vectors are compared. What
the found links connect is compared in full, so the returned numbers of links are
exact within a component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corescope.llm.components import connected_components
from corescope.sources.tables import materialize

MIN_COSINE = 0.93
#: Vectors in a region and least number of regions of a vector, where a label needs several.
REGION, REGIONS_OF_EACH = 20_000, 3
#: Vectors of such a label that are compared with all of it.
PROBES = 1000
#: Vectors that regions form around, for each label at most.
MAX_CENTRES = 20_000
#: Vectors in a shard and shards of a vector.
SHARD, SHARDS_OF_EACH = 1000, 2
#: Candidates and length of a neighbour list, and how much nearer a kept
#: neighbour must be to a candidate to replace it.
CANDIDATES, NEIGHBOURS, SPREAD = 40, 20, 1.2
#: Vectors that a search holds; the next counts where links were missed.
BEAMS = 24, 48, 96
#: Vectors of a region whose links are looked up by brute force, and the share of them to find.
AUDITED, MIN_RECALL = 100, 0.99
#: Up to this size all vectors of a region are looked up so.
AUDITED_WHOLE = 250
#: Vectors compared with each other in one task.
BLOCK = 2048


def _nearest(scores: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` highest scores of each row, highest first."""
    n = min(n, scores.shape[1])
    best = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(scores, best, 1), axis=1, kind="stable"), 1)


def _pruned(x: np.ndarray) -> np.ndarray:
    """Neighbour lists of one shard, filled up with -1. The nearest candidate
    stays, and those much nearer to it than to the vector itself go; and so on."""
    cosine = x @ x.T
    np.fill_diagonal(cosine, -2)
    candidates = _nearest(cosine, min(CANDIDATES, len(x) - 1))
    apart = 2 - 2 * np.take_along_axis(cosine, candidates, 1)
    rows, open_ = np.arange(len(x)), np.ones(candidates.shape, bool)
    lists = np.full((len(x), NEIGHBOURS), -1)
    for i in range(NEIGHBOURS):
        at = open_.argmax(axis=1)
        some = open_[rows, at]
        if not some.any():
            break
        chosen = candidates[rows, at]
        lists[some, i] = chosen[some]
        open_ &= SPREAD**2 * (2 - 2 * cosine[chosen[:, None], candidates]) > apart
        open_[rows, at] = False
    return lists


def build_graph(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """United neighbour lists, filled up with -1, and the medoids to start from."""
    n_shards = -(-len(x) // SHARD)
    centres = x[:: max(len(x) // n_shards, 1)][:n_shards]
    for _ in range(4):
        own = np.argmax(x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    shards = _nearest(x @ centres.T, SHARDS_OF_EACH)
    links, medoids = [], []
    for shard in range(n_shards):
        members = np.flatnonzero((shards == shard).any(axis=1))
        for part in np.array_split(members, max(1, round(len(members) / (3 * SHARD)))):
            if len(part):
                medoids.append(part[np.argmax(x[part] @ centres[shard])])
            if len(part) > 1:
                lists = _pruned(x[part])
                source = np.repeat(part, NEIGHBOURS)[lists.ravel() >= 0]
                links.append(np.stack([source, part[lists[lists >= 0]]]))
    a, b = np.hstack(links) if links else np.zeros((2, 0), int)
    a, b = np.divmod(np.unique(np.concatenate([a * len(x) + b, b * len(x) + a])), len(x))
    place = np.arange(len(a)) - np.searchsorted(a, a)
    kept = place < 4 * NEIGHBOURS
    united = np.full((len(x), int(place[kept].max(initial=0)) + 1), -1)
    united[a[kept], place[kept]] = b[kept]
    return united, np.unique(medoids)


def greedy_search(x: np.ndarray, united: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` best vectors found for each query, itself among them, -1 where there are fewer.
    Each step looks at the neighbours of the best vector not yet looked from."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(x) + 1), bool)  # the last column takes the -1 of short lists
    first = starts[_nearest(x[queries] @ x[starts].T, beam - 1)]
    found = np.full((len(queries), beam), -1)
    found[:, 0] = queries
    found[:, 1 : first.shape[1] + 1] = np.where(first == queries[:, None], -1, first)
    score = np.where(found >= 0, np.einsum("qd,qbd->qb", x[queries], x[found]), -2)
    seen[rows[:, None], found] = seen[:, -1] = True
    done = found < 0
    while True:
        at = np.where(done, -3, score).argmax(axis=1)
        active = rows[~done[rows, at]]
        if not len(active):
            return found
        done[active, at[active]] = True
        near = united[found[active, at[active]]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        reached = np.where(fresh, np.einsum("qd,qnd->qn", x[queries[active]], x[near]), -2)
        all_found, all_scores = np.hstack([found[active], near]), np.hstack([score[active], reached])
        all_done = np.hstack([done[active], ~fresh])
        best = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
        found[active], score[active], done[active] = (np.take_along_axis(v, best, 1) for v in (all_found, all_scores, all_done))


def _roots(links: np.ndarray, root: np.ndarray) -> np.ndarray:
    """The smallest row that ``links`` connect each row to, given the smallest known so far."""
    while True:
        before = root.copy()
        low = np.minimum(before[links[:, 0]], before[links[:, 1]])
        for end in (links[:, 0], links[:, 1]):
            np.minimum.at(root, before[end], low)
        root = root[root]
        if (root == before).all():
            return root


def _stars(root: np.ndarray) -> np.ndarray:
    """Each row that is connected to a smaller one, with the smallest."""
    moved = np.flatnonzero(root != np.arange(len(root)))
    return np.stack([moved, root[moved]], axis=1)


def _parts(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, -(-len(rows) // 256)) if len(rows) else []


def _compared(x: np.ndarray, rows: np.ndarray, root: np.ndarray) -> np.ndarray:
    """``root`` after ``rows`` were compared with all of ``x``."""
    for part in _parts(rows):
        row, near = np.nonzero((x[part] @ x.T >= MIN_COSINE) & (root[part][:, None] != root))
        root = _roots(np.stack([part[row], near], axis=1), root)
    return root


def region_links(x: np.ndarray) -> np.ndarray:
    """Pairs of rows of ``x`` (unit vectors) that connect what lies in range,
    fewer than there are rows."""
    flat = x.astype(np.float32)
    united, starts = build_graph(flat)
    audited = np.arange(len(x)) if len(x) <= AUDITED_WHOLE else np.linspace(0, len(x) - 1, AUDITED).astype(int)
    q, other = np.nonzero(x[audited] @ x.T >= MIN_COSINE)
    truth = np.stack([audited[q], other], axis=1)[audited[q] != other]
    share = 1 / np.bincount(truth[:, 0], minlength=len(x))[truth[:, 0]]  # each audited vector counts the same
    for beam in BEAMS:
        pairs, crowded = [], []
        for part in _parts(np.arange(len(x))):
            found = greedy_search(flat, united, starts, part, beam)
            close = (found >= 0) & (np.einsum("qd,qbd->qb", x[part], x[found]) >= MIN_COSINE)
            pairs.append(np.stack([np.repeat(part, close.sum(axis=1)), found[close]], axis=1))
            crowded.append(part[close.all(axis=1)])  # more may lie in range than the beam holds
        root = _compared(x, np.concatenate(crowded), _roots(np.concatenate(pairs), np.arange(len(x))))
        hits = root[truth[:, 0]] == root[truth[:, 1]]
        if share[hits].sum() >= MIN_RECALL * share.sum():
            return _stars(_roots(truth, root))
    return _stars(_compared(x, np.arange(len(x)), root))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return _unit(column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small numbers stay in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _shared_after(a: np.ndarray, b: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """To how many of its nearest centres each vector of a pair must be dealt for the two to meet."""
    ranks = [np.argsort(np.argsort(-(x @ centres.T), axis=1), axis=1) for x in (a, b)]
    return np.maximum(*ranks).min(axis=1) + 1


def _regions_of_each(vectors: DataFrame, probes: dict, centres: dict) -> dict:
    """For each label and length, to how many regions its vectors must be dealt
    so that a share of MIN_RECALL of the probes meets its farthest link. A probe
    without links stands for one with a link at the limit of the range."""

    def farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = np.stack([batch.column(c).to_numpy() for c in ("label", "dims")], axis=1)
            for kind in set(map(tuple, kinds.tolist())) & probes.keys():
                own = batch.filter(pa.array((kinds == kind).all(axis=1)))
                cosine = probes[kind] @ _matrix(own.column("vector")).T
                cosine[(cosine < MIN_COSINE) | (cosine > 1 - 1e-12)] = 2  # out of range, or the probe itself
                at = cosine.argmin(axis=1)
                score = cosine[np.arange(len(at)), at]
                linked = np.flatnonzero(score < 2)
                found = own.take(pa.array(at[linked]))
                yield pa.RecordBatch.from_arrays([*found.columns, pa.array(linked), pa.array(score[linked])], [*found.schema.names, "probe", "score"])

    links = (
        vectors.select("label", "dims", "vector").mapInArrow(farthest, "label long, dims int, vector array<double>, probe long, score double")
        .groupBy("label", "dims", "probe").agg(F.min_by("vector", "score").alias("vector"))
    )
    partners, rng = {}, np.random.default_rng(0)
    for kind, x in probes.items():
        aside = rng.normal(size=x.shape)
        aside -= (aside * x).sum(axis=1, keepdims=True) * x
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        partners[kind] = MIN_COSINE * x + (1 - MIN_COSINE**2) ** 0.5 * aside
    for row in links.collect():
        partners[row.label, row.dims][row.probe] = row.vector
    counts = {}
    for kind, x in probes.items():
        parts = zip(*(np.array_split(v, -(-len(x) // 100)) for v in (x, partners[kind])))
        counts[kind] = int(np.quantile(np.concatenate([_shared_after(*part, centres[kind]) for part in parts]), MIN_RECALL, method="higher"))
    return counts


def _regions(vectors: DataFrame, region: int) -> DataFrame:
    """``vectors`` with ``region``, once for each region a vector lies in. A
    label of up to ``region`` vectors is one region. Where a region still gets
    more than twice as many, its vectors are dealt to parts, and each pair of
    parts makes a region, so that any two vectors still meet."""
    kinds = vectors.groupBy("label", "dims").agg(F.count("*").alias("n"))
    large = kinds.where(F.col("n") > region)
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    centre = chance < F.least(F.lit(4.0) / region, F.lit(float(MAX_CENTRES)) / F.col("n"))
    probe = F.pmod(F.xxhash64("id", F.lit("probe")), F.lit(1 << 30)) / float(1 << 30) < F.lit(float(PROBES)) / F.col("n")
    chosen = vectors.join(large, ["label", "dims"]).select("label", "dims", "vector", centre.alias("centre"), probe.alias("probe"))
    centres, probes = {}, {}
    for row in chosen.where("centre or probe").collect():
        for chosen_as, kinds_of in ((row.centre, centres), (row.probe, probes)):
            if chosen_as:
                kinds_of.setdefault((row.label, row.dims), []).append(row.vector)
    centres, probes = ({kind: _unit(np.array(x)) for kind, x in of.items()} for of in (centres, probes))
    probes = {kind: x for kind, x in probes.items() if kind in centres}
    of_each = _regions_of_each(vectors, probes, centres) if probes else {}

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions = []
            for label, dims, vector in zip(*(batch.column(c).to_pylist() for c in ("label", "dims")), batch.column("vector")):
                near = centres.get((label, dims))
                regions.append([0] if near is None else _nearest((near @ vector.values.to_numpy())[None], max(REGIONS_OF_EACH, of_each.get((label, dims), 0)))[0].tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(regions, pa.list_(pa.int64()))], [*batch.schema.names, "regions"])

    placed = vectors.mapInArrow(dealt, "id long, label long, dims int, vector array<double>, regions array<long>")
    placed = placed.withColumn("region", F.explode("regions")).drop("regions")
    parts = placed.groupBy("label", "dims", "region").agg(F.ceil(F.count("*") / (2 * region)).alias("parts"))
    own = F.pmod(F.xxhash64("id", F.lit("part")), "parts")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return (
        placed.join(parts, ["label", "dims", "region"]).withColumn("own", own).withColumn("other", other)
        .where("parts = 1 or own != other")
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    )


def _component_counts(vectors: DataFrame, components: DataFrame) -> DataFrame:
    """``id, others``: rows in range of each vector of a component, its own copies left out."""
    members = components.select(F.col("node").alias("id"), "component").unionByName(
        components.select(F.col("component").alias("id"), "component").distinct()
    )
    members = vectors.join(members, "id")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), "blocks")
    rows = (
        members.join(blocks, "component").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "copies", "vector",
        )
    )

    def count(table: pa.Table) -> pa.Table:
        x, own, copies = _matrix(table["vector"]), table["own"].to_numpy(), table["copies"].to_numpy()
        near = x @ x.T >= MIN_COSINE
        np.fill_diagonal(near, False)
        if table["low"][0].as_py() != table["high"][0].as_py():
            near &= own[:, None] != own[None, :]  # pairs within a block are counted with that block
        return pa.table({"id": table["id"], "others": near @ copies})

    return rows.groupBy("component", "low", "high").applyInArrow(count, "id long, others long").groupBy("id").agg(F.sum("others").alias("others"))


def near_duplicates(rows: DataFrame, region: int = REGION) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of
    ``rows(vec_id, embedding, label)``.

    Vectors link when their labels are equal and their cosine is at least
    MIN_COSINE. A vector without label, one that is null or zero, and one that
    holds a null or a number that is not finite link with nothing, and vectors
    of different length never link. ``component_id`` is the smallest vec_id
    that links reach; rows repeated under one vec_id link like any others."""
    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), numbers.alias("vector"))
    sound = F.coalesce(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    vectors = materialize(
        rows.where("vector is not null").groupBy("label", "vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("dims", F.size("vector")), "vectors",
    )

    def linked(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        pairs = region_links(_matrix(table["vector"]))
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    placed = _regions(vectors.select("id", "label", "dims", "vector"), region)
    links = placed.groupBy("label", "dims", "region", "low", "high").applyInArrow(linked, "a long, b long")
    components = connected_components(links)
    classes = (
        vectors.join(components.withColumnRenamed("node", "id"), "id", "left").join(_component_counts(vectors, components), "id", "left")
        .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component_id"))
    )
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = rows.where("vector is not null").join(classes, ["label", "vector"]).select("vec_id", F.col("links").alias("n_links"), "component_id")
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
