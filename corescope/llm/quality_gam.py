"""Quality score that can be read off tables.

A generalised additive model: each measured feature of a text is cut into bins
and has a table with one value for each bin, and a few pairs of features have a
table over both. A text's log-odds are the sum of the values it meets. Tables
are learned by boosting shallow trees on one feature after the other, round and
round, so that related features share what they explain; the pairs that lower
the remaining error most are boosted last."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corescope.llm import measures
from corescope.llm import textbytes as tb
from corescope.llm.quality_rules import labelled_sample

#: Labelled documents of each kind that the model is fitted on.
SAMPLE_OF_EACH = 4000
FEATURES = [
    "words", "word_length", "symbols", "repeated_lines", "repeated_words", "different_words",
    "upper_case", "digits", "bars", "exclamations", "stops", "line_words", "beyond_ascii",
]
BINS, PAIR_BINS, PAIRS = 32, 8, 5
ROUNDS, PAIR_ROUNDS, STEP = 150, 50, 0.15


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row for each text, one column for each of FEATURES."""
    counts = measures.count(data, offsets)
    n = len(offsets) - 1
    words, size = np.maximum(counts.n_words, 1), np.maximum(np.diff(offsets), 1)
    _, different = np.unique(tb.mixed(counts.word_hashes + counts.word_texts.astype(np.uint64)), return_index=True)

    def share(low: int, high: int) -> np.ndarray:
        return tb.per_text((data >= low) & (data <= high), offsets) / size

    return np.stack(
        [
            np.log1p(counts.n_words), counts.word_chars / words, counts.n_symbols / words,
            counts.n_dup_lines / np.maximum(counts.n_lines, 1), counts.n_repeat_words / words,
            np.bincount(counts.word_texts[different], minlength=n) / np.sqrt(words),
            share(65, 90), share(48, 57), share(124, 124), share(33, 33), share(46, 46),
            np.log1p(counts.n_words / np.maximum(counts.n_lines, 1)), share(128, 255),
        ],
        axis=1,
    )


def _shrunk(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return slope / (curve + 1.0)


def _tree(slope: np.ndarray, curve: np.ndarray, leaves: int = 4) -> np.ndarray:
    """Value for every bin of the tree that splits the bins in order, each time
    where the error falls most."""
    s, c = np.append(0, np.cumsum(slope)), np.append(0, np.cumsum(curve))
    borders = [0, len(slope)]
    for _ in range(leaves - 1):
        best = (1e-9, 0)
        for a, b in zip(borders, borders[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                left, right, whole = s[at] - s[a], s[b] - s[at], s[b] - s[a]
                gain = left**2 / (c[at] - c[a] + 1) + right**2 / (c[b] - c[at] + 1) - whole**2 / (c[b] - c[a] + 1)
                best = max(best, (gain.max(), int(at[gain.argmax()])))
        if not best[1]:
            break
        borders = sorted([*borders, best[1]])
    values = _shrunk(np.diff(s[borders]), np.diff(c[borders]))
    return np.repeat(values, np.diff(borders))


def _quadrants(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the tree that cuts a square table once each way."""
    s, c = np.zeros((2, PAIR_BINS + 1, PAIR_BINS + 1))
    s[1:, 1:], c[1:, 1:] = slope.cumsum(0).cumsum(1), curve.cumsum(0).cumsum(1)

    def parts(t: np.ndarray) -> np.ndarray:
        a, b, all_, inner = t[1:-1, -1:], t[-1:, 1:-1], t[-1, -1], t[1:-1, 1:-1]
        return np.stack([inner, a - inner, b - inner, all_ - a - b + inner])

    gain = (parts(s) ** 2 / (parts(c) + 1)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    low_low, low_high, high_low, high_high = _shrunk(parts(s)[:, i, j], parts(c)[:, i, j])
    values = np.full((PAIR_BINS, PAIR_BINS), high_high)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1] = low_low, low_high, high_low
    return gain[i, j], values


@dataclass
class Tables:
    """``edges[f]`` part the bins of feature f; ``pairs`` maps two features to
    a square table over coarser bins."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    single: np.ndarray = field(default_factory=lambda: np.zeros((len(FEATURES), BINS)))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of features."""
        at = self.bins(values)
        odds = self.intercept + self.single[np.arange(len(FEATURES)), at].sum(axis=1)
        for (a, b), table in self.pairs.items():
            odds += table[at[:, a] * PAIR_BINS // BINS, at[:, b] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def boost(values: np.ndarray, good: np.ndarray) -> Tables:
    """Learn the tables from rows of features and their labels."""
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in values.T]
    tables = Tables(edges, float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1))))
    at, odds = tables.bins(values), np.full(len(good), tables.intercept)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f in range(len(FEATURES)):
            slope, curve = (np.bincount(at[:, f], x, BINS) for x in residual())
            change = STEP * _tree(slope, curve)
            tables.single[f] += change
            odds += change[at[:, f]]
    coarse = at * PAIR_BINS // BINS

    def cut(a: int, b: int) -> tuple[float, np.ndarray]:
        cell = coarse[:, a] * PAIR_BINS + coarse[:, b]
        return _quadrants(*(np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in residual()))

    chosen = sorted(combinations(range(len(FEATURES)), 2), key=lambda p: -cut(*p)[0])[:PAIRS]
    tables.pairs = {p: np.zeros((PAIR_BINS, PAIR_BINS)) for p in chosen}
    for _ in range(PAIR_ROUNDS):
        for a, b in chosen:
            change = STEP * cut(a, b)[1]
            tables.pairs[a, b] += change
            odds += change[coarse[:, a], coarse[:, b]]
    return tables


def fit(docs: DataFrame, labels: DataFrame, of_each: int = SAMPLE_OF_EACH) -> Tables:
    """Learn from at most ``of_each`` labelled documents of each kind. Without
    labels every text scores 0.5."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tb.slices(batches):
            columns = [pa.array(c) for c in features(data, offsets).T]
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int32()), *columns], ["quality", *FEATURES])

    schema = "quality int, " + ", ".join(f"{name} double" for name in FEATURES)
    rows = labelled_sample(docs, labels, of_each).mapInArrow(measured, schema).toPandas().sort_values(["quality", *FEATURES])
    if rows.empty:
        return Tables([np.zeros(0)] * len(FEATURES))
    return boost(rows[FEATURES].to_numpy(), rows["quality"].to_numpy(float))


def classify(docs: DataFrame, tables: Tables) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``, from ``text``
    alone. ``score`` is the probability of good quality and ``predicted`` is 1
    from 0.5 on. Null and empty texts are scored as texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tb.slices(batches):
            score = tables.score(features(data, offsets))
            columns = [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, predicted int"
    )
