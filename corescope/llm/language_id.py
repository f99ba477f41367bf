"""Language of a text by which languages know its character n-grams.

Each language has a Bloom filter of the character triples that its texts use.
The filters are bit-sliced: one table whose slots hold a bit for each language,
so that ANDing the slots of a triple gives all languages that contain it. A
text's triples are counted for each language, the count that chance hits would
give is taken off, and the language that explains most triples is predicted."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corescope.llm import textbytes as tb

#: Documents of each language that its filter is learned from.
SAMPLE_OF_EACH = 400
#: Least share of a language's sampled documents that use a triple of its filter.
MIN_SHARE = 0.02
SLOT_BITS = 18
UNKNOWN = "und"
#: Least score of a text that counts as written in a learned language.
MIN_SCORE = 0.3


@lru_cache(1)
def _folded() -> np.ndarray:
    """Lower-case letter for every code point, 32 for what is no letter. No
    letters are assigned beyond the end of the table."""
    found = np.full(0x33480, 32, np.uint32)
    for point in range(len(found)):
        letter = chr(point)
        if letter.isalpha():
            low = letter.lower()
            found[point] = ord(low) if len(low) == 1 else point
    return found


def triples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter triples as numbers, the text each stands in, and whether each
    text has a letter. What is no letter counts as a space, and a space stands
    only at the edge of a triple. Texts are padded by a space on both sides."""
    points, first = tb.characters(data, offsets)
    table = _folded()
    letters = table[np.minimum(points, len(table) - 1)]
    n = len(offsets) - 1
    places = np.arange(len(letters)) + 1 + 2 * np.repeat(np.arange(n), np.diff(first))
    padded = np.full(len(letters) + 2 * n, 32, np.uint64)
    padded[places] = letters
    middle = places[letters != 32]
    found = padded[middle - 1] << np.uint64(42) | padded[middle] << np.uint64(21) | padded[middle + 1]
    texts = np.repeat(np.arange(n), tb.per_text(letters != 32, first))
    return found, texts, np.bincount(texts, minlength=n) > 0


@dataclass
class Filters:
    """``slots`` holds a row for every 64 languages."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @staticmethod
    def _places(found: np.ndarray) -> list[np.ndarray]:
        hashes = tb.mixed(found)
        return [(hashes >> np.uint64(shift) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for shift in (46, 28, 10)]

    @classmethod
    def build(cls, known: dict[str, np.ndarray]) -> Filters:
        languages = sorted(known)
        slots = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
        chance = np.zeros(len(languages))
        for i, language in enumerate(languages):
            places = np.unique(np.concatenate(cls._places(known[language])))
            slots[i // 64, places] |= np.uint64(1 << i % 64)
            chance[i] = (len(places) / (1 << SLOT_BITS)) ** 3
        if len(languages) <= 8:
            slots = slots.astype(np.uint8)  # stays in the processor's cache
        return cls(languages, slots, chance)

    def explained(self, found: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
        """Share of each text's triples that each language knows, without chance hits."""
        places = self._places(found)
        total = np.maximum(np.bincount(texts, minlength=n), 1)
        shares = np.zeros((n, len(self.languages)))
        ends = np.append(0, np.cumsum(np.bincount(texts, minlength=n)))
        for block, table in enumerate(self.slots):
            masks = table[places[0]] & table[places[1]] & table[places[2]]
            for i in range(64 * block, min(64 * block + 64, len(self.languages))):
                hits = tb.per_text(masks >> masks.dtype.type(i % 64) & masks.dtype.type(1), ends) / total
                shares[:, i] = np.clip((hits - self.chance[i]) / (1 - self.chance[i]), 0, 1)
        return shares

    def best(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the language that explains most of each text, and its
        share; the number after the last language where there is no letter."""
        found, texts, lettered = triples(data, offsets)
        n, none = len(offsets) - 1, len(self.languages)
        shares = np.hstack([self.explained(found, texts, n), np.zeros((n, 1))])
        best = np.where(lettered, shares[:, : max(none, 1)].argmax(axis=1), none)
        return best, shares[np.arange(n), best]


def fit(docs: DataFrame, of_each: int = SAMPLE_OF_EACH) -> Filters:
    """Learn the filters from ``docs(doc_id, text, lang)``: at most ``of_each``
    documents of each language, chosen by a hash of their id."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tb.slices(batches):
            langs = batch.column("lang").dictionary_encode()
            codes = langs.indices.to_numpy()
            found, texts, _ = triples(data, offsets)
            _, once = np.unique(tb.mixed(found) + tb.mixed(texts.astype(np.uint64)), return_index=True)
            found, own = found[once], codes[texts[once]]
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                grams, times = np.unique(found[own == code], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(times)], ["lang", "gram", "n"]
                )

    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    some = (
        docs.where("lang is not null and doc_id is not null").select("doc_id", "lang")
        .withColumn("at", F.row_number().over(order)).where(F.col("at") <= of_each).select("doc_id", "lang").distinct()
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("lang", "text")
    size = some.groupBy("lang").agg(F.count("*").alias("docs"))
    grams = (
        sample.mapInArrow(counted, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .join(F.broadcast(size), "lang").where(F.col("n") >= F.greatest(F.lit(1.0), MIN_SHARE * F.col("docs")))
        .groupBy("lang").agg(F.sort_array(F.collect_list("gram")).alias("grams"))
    )
    return Filters.build({row.lang: np.array(row.grams, np.int64).view(np.uint64) for row in grams.collect()})


def predict(docs: DataFrame, filters: Filters) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from ``text``
    alone. ``score`` is the share of the text's letter triples that the
    predicted language knows; of equal languages the first by name is taken.
    A text that is null or has no letter is ``und`` with score 0, as is every
    text when no language was learned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*filters.languages, UNKNOWN], object)
        for batch, data, offsets in tb.slices(batches):
            best, score = filters.best(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )


def keep_known(docs: DataFrame, filters: Filters, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the learned languages.
    Texts that are null or have no letter go."""
    return tb.keep_texts(docs, lambda data, offsets: filters.best(data, offsets)[1] >= min_score)
