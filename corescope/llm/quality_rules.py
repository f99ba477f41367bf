"""Rules that decide which documents are fit for training.

Two fixed rules on counts come first. What passes is scored by a logistic
regression on hashed word and character n-grams, trained on documents labelled
for quality and calibrated to probabilities on labelled documents it was not
trained on; a fixed threshold on that probability decides."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corescope.llm import measures
from corescope.llm import textbytes as tb

#: Least number of words, and largest share of words (in percent) in repeated windows.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Least probability of good quality of a document that stays: only what is very likely bad goes.
MIN_PROBABILITY = 0.2
#: Labelled documents of each kind that the model is fitted on.
SAMPLE_OF_EACH = 1500
#: Every fourth of them, by hash, calibrates.
CALIBRATE_ONE_IN = 4
BUCKET_BITS = 17
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def ngram_buckets(counts: measures.Counts, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of single words, word pairs and character triples, each with
    the text it stands in. Each family has a third of the table to itself."""
    shift = np.uint64(64 - BUCKET_BITS)
    hashes, texts = counts.word_hashes, counts.word_texts
    pairs = tb.mixed(hashes[:-1] * np.uint64(3) + hashes[1:])
    together = texts[:-1] == texts[1:]
    points, first = tb.characters(data, offsets)
    points = points.astype(np.uint64)
    triples = tb.mixed(points[:-2] << np.uint64(42) | points[1:-1] << np.uint64(21) | points[2:])
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = owner[:-2] == owner[2:]
    for family, (found, at) in enumerate([(hashes, texts), (pairs[together], texts[:-1][together]), (triples[inside], owner[:-2][inside])]):
        yield (found >> shift).astype(np.int64) + (family << BUCKET_BITS), at


@dataclass
class Model:
    """Weights of the n-gram buckets; the margin of a text is the bias plus,
    for each family, the mean weight of its n-grams. ``slope`` and ``level``
    turn the margin into a calibrated log-odds."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    level: float = 0.0

    def probability(self, counts: measures.Counts, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(offsets) - 1
        margin = np.full(n, self.bias)
        for buckets, at in ngram_buckets(counts, data, offsets):
            margin += np.bincount(at, self.weights[buckets], n) / np.maximum(np.bincount(at, minlength=n), 1)
        return _logistic(self.slope * margin + self.level)


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def labelled_sample(docs: DataFrame, labels: DataFrame, of_each: int) -> DataFrame:
    """``text, quality, fold`` of at most ``of_each`` labelled documents of
    each kind, chosen by a hash of their id. Rows without id or label are left out."""
    chosen = None
    for kind in (0, 1):
        some = (
            labels.where((F.col("quality") == kind) & F.col("doc_id").isNotNull())
            .select("doc_id", "quality").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(of_each)
        )
        chosen = some if chosen is None else chosen.unionByName(some)
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(CALIBRATE_ONE_IN))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality", fold.alias("fold"))


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every text the distinct buckets and their shares within the family."""
    for batch, data, offsets in tb.slices(batches):
        n, rows, columns, values = batch.num_rows, [], [], []
        for buckets, at in ngram_buckets(measures.count(data, offsets), data, offsets):
            pairs, times = np.unique(at << 24 | buckets, return_counts=True)
            rows.append(pairs >> 24)
            columns.append(pairs & 0xFFFFFF)
            values.append(times / np.bincount(at, minlength=n)[pairs >> 24])
        rows, columns, values = map(np.concatenate, (rows, columns, values))
        order = np.argsort(rows, kind="stable")
        ends = np.append(0, np.cumsum(np.bincount(rows, minlength=n))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("quality").cast(pa.int32()), batch.column("fold").cast(pa.int32()),
                pa.ListArray.from_arrays(ends, pa.array(columns[order].astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(values[order].astype(np.float32))),
            ],
            ["quality", "fold", "buckets", "shares"],
        )


def _descend(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, wanted: np.ndarray, steps: int = 120) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, by gradient steps whose size
    adapts to each weight. Both kinds weigh the same."""
    size = 3 << BUCKET_BITS
    share = np.where(wanted == 1, 0.5 / max(wanted.sum(), 1), 0.5 / max((1 - wanted).sum(), 1))
    weights, bias, seen = np.zeros(size), 0.0, np.full(size, 1e-12)
    for _ in range(steps):
        off = share * (_logistic(np.bincount(rows, values * weights[columns], len(wanted)) + bias) - wanted)
        slope = np.bincount(columns, values * off[rows], size) + 1e-9 * weights
        seen += slope**2
        weights -= slope / np.sqrt(seen)
        bias -= off.sum()
    return weights, bias


def _calibrate(margin: np.ndarray, wanted: np.ndarray) -> tuple[float, float]:
    """Slope and level that turn margins into log-odds, by Newton steps on
    targets held off 0 and 1."""
    good, bad = wanted.sum(), (1 - wanted).sum()
    target = np.where(wanted == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    inputs, found = np.stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = _logistic(found @ inputs)
        curve = (inputs * np.maximum(p * (1 - p), 1e-6)) @ inputs.T + 1e-3 * np.eye(2)
        found = found - np.clip(np.linalg.solve(curve, inputs @ (p - target)), -2, 2)
    return max(found[0], 1e-3), found[1]


def fit(docs: DataFrame, labels: DataFrame, of_each: int = SAMPLE_OF_EACH) -> Model:
    """Fit on at most ``of_each`` labelled documents of each kind. Without
    labels of both kinds the model gives every text probability 1."""
    sample = labelled_sample(docs, labels, of_each)
    table = sample.mapInArrow(_sparse_rows, "quality int, fold int, buckets array<int>, shares array<float>").toArrow().combine_chunks()
    wanted = table["quality"].to_numpy().astype(float)
    held = table["fold"].to_numpy() == 0
    if len(set(wanted[~held])) < 2:
        return Model(np.zeros(3 << BUCKET_BITS, np.float32), 40.0)
    lists = table["buckets"].combine_chunks()
    rows = np.repeat(np.arange(len(wanted)), lists.value_lengths().to_numpy())
    columns, values = lists.flatten().to_numpy(), table["shares"].combine_chunks().flatten().to_numpy()
    used = ~held[rows]
    place = np.cumsum(~held) - 1
    weights, bias = _descend(place[rows[used]], columns[used], values[used], wanted[~held])
    margin = np.bincount(rows, values * weights[columns], len(wanted)) + bias
    slope, level = _calibrate(margin[held], wanted[held]) if held.any() else (1.0, 0.0)
    return Model(weights.astype(np.float32), bias, slope, level)


def verdicts(
    model: Model, data: np.ndarray, offsets: np.ndarray, min_probability: float = MIN_PROBABILITY
) -> tuple[measures.Counts, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each text, whether it fails the fixed rules, its probability
    of good quality, and whether it stays."""
    counts = measures.count(data, offsets)
    failed = (counts.n_words < MIN_WORDS) | (100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words)
    quality = model.probability(counts, data, offsets)
    return counts, failed, quality, ~failed & (quality >= min_probability)


def apply_rules(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``quality`` (a probability)
    and ``kept`` for every row of ``docs``. A null or empty text has no words
    and fails. Repeated rows give equal rows; other columns are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tb.slices(batches):
            counts, *rest = verdicts(model, data, offsets)
            columns = [*(getattr(counts, name) for name in COUNTS), *rest]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *COUNTS, "base_failed", "quality", "kept"]
            )

    schema = "doc_id long, " + "".join(f"{name} long, " for name in COUNTS) + "base_failed boolean, quality double, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def keep_good(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that the rules keep."""
    return tb.keep_texts(docs, lambda data, offsets: verdicts(model, data, offsets)[3])
