"""Hard negatives: vectors of other labels that score almost as high as an anchor's positives.

Vectors are split around points that lie far apart, each to its nearest point, and so on
down to leaves. Every point knows the least and the greatest distance to the members of each
subtree beside it. The scores that an anchor looks for make a ring of distances around it; a subtree
whose distances can't meet the ring is passed over, and in a leaf all scores are computed exactly.

The highest level of the tree is common to all: it deals vectors to tasks, and anchors to the
subtrees that they can't pass over. The tasks build the levels below. One more coordinate gives all
vectors the same length, so that a higher score is always a shorter distance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corescope.sources.tables import materialize

#: Components are rounded down to multiples of 1 / SCALE, which makes scores whole numbers that every machine computes alike.
SCALE = 256
#: Positives of an anchor, negatives of a positive, and the least share of its score that they have, in percent.
POSITIVES, NEGATIVES, LEAST_PERCENT = 5, 5, 80
#: Vectors that the highest split points are chosen from, and how many points a split has.
SAMPLE, POINTS, INNER_POINTS = 2048, 64, 12
#: Vectors and anchors' searches that meet in one task, and vectors in a leaf.
PART, BLOCK, LEAF = 20_000, 4096, 256


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = table.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class Space:
    """Distances between vectors that are raised to the common length ``radius``."""

    square: float  # of the greatest length

    def raised(self, x: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.square - np.einsum("nd,nd->n", x, x), 0)
        return np.hstack([x, np.sqrt(rest)[:, None]])

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * self.square - 2 * (self.raised(a) @ self.raised(b).T), 0))

    def from_scores(self, x: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distance from each of ``x``, which stay on the ground, to what has the given scores."""
        own = np.einsum("nd,nd->n", x, x).reshape(-1, *[1] * (scores.ndim - 1))
        return np.sqrt(np.maximum(own + self.square - 2 * scores, 0))

    @property
    def slack(self) -> float:
        """More than rounding can change a distance."""
        return 1e-6 * self.square**0.5

    def scores(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        exact = float if self.square < 2**53 else np.longdouble
        return a.astype(exact) @ b.astype(exact).T


def far_points(space: Space, x: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different rows of ``x``, each the farthest from those before."""
    chosen, apart = [0], space.between(x, x[:1])[:, 0]
    while len(chosen) < n and apart.max() > space.slack:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, space.between(x, x[chosen[-1:]])[:, 0])
    return x[chosen]


@dataclass
class Split:
    """Split points, and the range of distances from each (row) to the members of each subtree (column)."""

    points: np.ndarray
    near: np.ndarray
    far: np.ndarray

    @classmethod
    def of(cls, apart: np.ndarray, own: np.ndarray, points: np.ndarray) -> Split:
        n = len(points)
        near, far = np.full((n, n), np.inf), np.full((n, n), -np.inf)
        for subtree in np.unique(own):
            near[:, subtree], far[:, subtree] = (f(apart[own == subtree], axis=0) for f in (np.min, np.max))
        return cls(points, near, far)

    def met(self, space: Space, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which subtrees may hold what scores from ``low`` to ``high`` with each of ``x``."""
        apart = space.from_scores(x, x @ self.points.T)
        inner, outer = (space.from_scores(x, s)[:, None] for s in (high, low))
        met = np.ones((len(x), len(self.points)), bool)
        for own, near, far in zip(apart.T[:, :, None], self.near, self.far):
            met &= (own - far <= outer + space.slack) & (near - own <= outer + space.slack) & (own + far >= inner - space.slack)
        return met


@dataclass
class Tree:
    rows: np.ndarray
    split: Split | None = None
    subtrees: list[Tree] = field(default_factory=list)

    @classmethod
    def build(cls, space: Space, x: np.ndarray, rows: np.ndarray) -> Tree:
        if len(rows) <= LEAF:
            return cls(rows)
        points = far_points(space, x[rows[:: max(1, len(rows) // (8 * INNER_POINTS))]], INNER_POINTS)
        apart = space.between(x[rows], points)
        own = apart.argmin(axis=1)
        if len(points) == 1 or (own == own[0]).all():  # all but equal
            return cls(rows)
        return cls(rows, Split.of(apart, own, points), [cls.build(space, x, rows[own == i]) for i in range(len(points))])


class Search:
    """The ``n`` best rows for each query: the highest scores from ``low`` to ``high``, smaller ids first among equals."""

    def __init__(self, space: Space, queries: pa.Table | pa.RecordBatch, n: int, same_label: bool) -> None:
        self.space, self.n, self.same_label, self.x = space, n, same_label, _matrix(queries)
        self.anchor, self.label, self.dims, self.low, self.high = (queries.column(c).to_numpy().copy() for c in ("anchor_id", "label", "dims", "low", "high"))
        self.found = np.zeros((3, 0), np.int64)

    def compare(self, queries: np.ndarray, x: np.ndarray, ids: np.ndarray, labels: np.ndarray, dims: np.ndarray) -> None:
        scores = self.space.scores(self.x[queries], x)
        fits = (scores >= self.low[queries, None]) & (scores <= self.high[queries, None]) & (self.dims[queries, None] == dims)
        fits &= ((self.label[queries, None] == labels) == self.same_label) & (self.anchor[queries, None] != ids)
        at, column = np.nonzero(fits)
        if not len(at):
            return
        new = np.stack([queries[at], scores[at, column].astype(np.int64), ids[column]])
        found = np.hstack([self.found, new])
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < self.n]
        last = found[:, place == self.n - 1]
        self.low[last[0]] = np.maximum(self.low[last[0]], last[1])

    def visit(self, tree: Tree, queries: np.ndarray, x: np.ndarray, *others: np.ndarray) -> None:
        if tree.split is None:
            self.compare(queries, x[tree.rows], *(o[tree.rows] for o in others))
            return
        for i, subtree in enumerate(tree.subtrees):
            met = tree.split.met(self.space, self.x[queries], self.low[queries], self.high[queries])[:, i]
            if met.any() and len(subtree.rows):
                self.visit(subtree, queries[met], x, *others)


def _columns(table: pa.Table) -> tuple[np.ndarray, ...]:
    return _matrix(table), *(table.column(c).to_numpy() for c in ("id", "label", "dims"))


@dataclass
class Index:
    """Vectors dealt to the subtrees of ``split`` and their ``parts``, some of them also here."""

    space: Space
    split: Split
    sample: pa.Table
    vectors: DataFrame
    parts: dict[int, int]

    @classmethod
    def build(cls, vectors: DataFrame) -> Index | None:
        """Index of ``vectors(id, label, dims, vector)``, None if there are none."""
        square = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
        square = vectors.agg(F.max(square)).first()[0]
        if square is None:
            return None
        space = Space(square)
        sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
        points = far_points(space, _matrix(sample), POINTS)

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    yield batch.append_column("subtree", pa.array(space.between(_matrix(batch), points).argmin(axis=1)))

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            near, far, sizes = np.full((len(points),) * 2, np.inf), np.full((len(points),) * 2, -np.inf), np.zeros(len(points), np.int64)
            for batch in batches:
                own = batch.column("subtree").to_numpy()
                split = Split.of(space.between(_matrix(batch), points), own, points) if len(batch) else None
                if split:
                    near, far, sizes = np.minimum(near, split.near), np.maximum(far, split.far), sizes + np.bincount(own, minlength=len(points))
            some = np.flatnonzero(sizes)
            yield pa.RecordBatch.from_pydict({"subtree": some, "n": sizes[some], "near": pa.array(near.T[some].tolist(), pa.list_(pa.float64())), "far": pa.array(far.T[some].tolist(), pa.list_(pa.float64()))})

        def united(table: pa.Table) -> pa.Table:
            near, far = (np.array(table[c].to_pylist()) for c in ("near", "far"))
            return pa.table({"subtree": table["subtree"][:1], "n": [sum(table["n"].to_pylist())], "near": [near.min(axis=0).tolist()], "far": [far.max(axis=0).tolist()]})

        schema = "subtree long, n long, near array<double>, far array<double>"
        vectors = materialize(vectors.mapInArrow(placed, "id long, label long, dims int, vector array<double>, subtree long"), "vector-subtrees")
        found = vectors.mapInArrow(ranges, schema).groupBy("subtree").applyInArrow(united, schema).collect()  # POINTS rows at most
        split = Split(points, np.full((len(points),) * 2, np.inf), np.full((len(points),) * 2, -np.inf))
        for row in found:
            split.near[:, row.subtree], split.far[:, row.subtree] = row.near, row.far
        return cls(space, split, sample, vectors, {row.subtree: -(-row.n // PART) for row in found})

    def search(self, queries: DataFrame, n: int, same_label: bool) -> DataFrame:
        """``anchor_id, key, id, score, rank`` for ``queries(anchor_id, key, label, dims, vector, low, high)``:
        the best ``n`` vectors with the anchor's label, or those with other labels."""
        space, split, sample = self.space, self.split, self.sample

        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                first = Search(space, batch, n, same_label)  # what the sample holds already narrows the ring
                first.compare(np.arange(len(batch)), *_columns(sample))
                met = split.met(space, first.x, first.low, first.high)
                batch = batch.set_column(batch.schema.get_field_index("low"), "low", pa.array(first.low))
                yield batch.append_column("subtrees", pa.array([np.flatnonzero(row).tolist() for row in met], pa.list_(pa.int64())))

        fields = "anchor_id long, key long, label long, dims int, vector array<double>, low double, high double"
        queries = queries.mapInArrow(dealt, fields + ", subtrees array<long>").withColumn("subtree", F.explode("subtrees")).drop("subtrees")
        queries = materialize(queries, "vector-queries")
        # every part of a subtree meets every block of the searches that come to it
        blocks = queries.groupBy("subtree").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).collect()  # POINTS rows at most
        grid = [(row.subtree, self.parts[row.subtree], row.blocks) for row in blocks]
        members, queries = (
            rows.join(F.broadcast(rows.sparkSession.createDataFrame(grid, "subtree long, parts long, blocks long")), "subtree") for rows in (self.vectors, queries)
        )
        every = lambda column: F.explode(F.sequence(F.lit(0).cast("long"), F.col(column) - 1))
        members = members.withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("block", every("blocks"))
        queries = queries.withColumn("block", F.pmod(F.xxhash64("anchor_id", "key"), "blocks")).withColumn("part", every("parts"))

        def best(members: pa.Table, queries: pa.Table) -> pa.Table:
            if not len(members) or not len(queries):
                return pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "key", "id", "score")})
            columns, search = _columns(members), Search(space, queries, n, same_label)
            search.visit(Tree.build(space, columns[0], np.arange(len(members))), np.arange(len(queries)), *columns)
            at, scores, ids = search.found
            return pa.table({"anchor_id": queries["anchor_id"].take(at), "key": queries["key"].take(at), "id": ids, "score": scores})

        keys = ["subtree", "part", "block"]
        found = members.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(best, "anchor_id long, key long, id long, score long")
        order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _sound(rows: DataFrame) -> DataFrame:
    """``id, label, dims, vector`` of the rows that take part, in scaled whole numbers, filled up with zeros to one length."""
    numbers = F.col("embedding").cast("array<double>")
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long"), numbers.alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")
    scaled = F.transform("vector", lambda v: F.floor(v * SCALE).cast("double"))
    return rows.select("id", "label", F.size("vector").alias("dims"), F.concat(scaled, F.array_repeat(F.lit(0.0), longest - F.size("vector"))).alias("vector"))


def mine(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows of
    ``rows(vec_id, embedding, label)`` that ``is_anchor``, a condition on the column ``id``, holds for.

    The score of two vectors is the inner product of their components, each scaled and rounded down to a whole
    number. The positives of an anchor are the POSITIVES best others with its label. The negatives of a positive are
    the NEGATIVES best vectors of other labels that score no higher than it does and at least LEAST_PERCENT of
    that. Of equal scores the smaller id comes first; where there are fewer, all are returned.

    Rows take no part if they have no vec_id, label or vector, an empty vector, or a component that is null or not finite.
    Vectors of different length are never compared. Of rows repeated under one vec_id, the least label and vector count."""
    index = Index.build(_sound(rows))
    if index is None:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    anchors = index.vectors.where(is_anchor).select(F.col("id").alias("anchor_id"), "label", "dims", "vector")
    everything = anchors.withColumns({"key": F.lit(0).cast("long"), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    fields = ["anchor_id", "key", "label", "dims", "vector", "low", "high"]
    positives = materialize(index.search(everything.select(fields), POSITIVES, True), "positives")
    rings = positives.select("anchor_id", F.col("id").alias("key"), (F.ceil(F.col("score") * LEAST_PERCENT / 100.0)).cast("double").alias("low"), F.col("score").cast("double").alias("high"))
    negatives = index.search(rings.where("low <= high").join(anchors, "anchor_id").select(fields), NEGATIVES, False)
    scores = positives.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.withColumnRenamed("key", "positive_id").join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
