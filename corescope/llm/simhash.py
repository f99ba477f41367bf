"""Near-duplicate texts by 64-bit SimHash fingerprints.

Fingerprints that differ in at most three bits are found without comparing all
pairs. A fingerprint is cut into two 23-bit segments and an 18-bit rest. The
binary Golay code covers every 23-bit word: a segment is decoded to the
codewords within distance four, of which there are one or six, and two segments
that differ in up to two bits always have a codeword in common. Three errors
spread over the pieces leave at least one of these combinations intact:

* the rest exact, and a codeword of either segment (at most one error in it);
* one segment exact, and a codeword of the other (at most two errors in it);
* one exact half of each of the three pieces (one error in each).

That gives up to 32 keys of 30 bits or more for each fingerprint. Fingerprints
with a common key are compared bit by bit."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corescope.llm.components import connected_components
from corescope.sources.tables import materialize

SEGMENT = 23
#: Generator polynomial of the binary Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
MAX_BITS = 3
#: Shingles hashed at a time, which bounds the memory of one very long text.
BLOCK = 1 << 16


def fingerprint(text: bytes, length: int) -> int:
    """SimHash of the ``length``-word shingles of a UTF-8 text, repeats
    included. Only A-Z are lower-cased and only ASCII white space parts words.
    A shorter text is one shingle; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    length = min(length, len(words))
    total = len(words) - length + 1
    votes = np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        part = words[at : at + BLOCK + length - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(length))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, length: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a long) of every row of ``docs``. A null text
    counts as one without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = pa.array([fingerprint(t.as_py() or b"", length) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


@lru_cache(1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of every 23-bit word, and for each remainder the error
    patterns of weight four or less that lead from a word to a codeword. There
    are one or six; where there is one, it is repeated."""
    single = []
    for bit in range(SEGMENT):
        word = 1 << bit
        for high in range(SEGMENT - 1, 10, -1):
            if word >> high & 1:
                word ^= GENERATOR << (high - 11)
        single.append(word)
    remainder = np.zeros(1, np.uint16)
    for r in single:
        remainder = np.concatenate([remainder, remainder ^ np.uint16(r)])
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(SEGMENT), weight):
            word = sum(1 << b for b in bits)
            errors[remainder[word]].append(word)
    return remainder, np.array([e if len(e) == 6 else e[:1] * 6 for e in errors], np.uint64)


def codewords(segment: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords near each 23-bit segment, six a row."""
    remainder, errors = _golay()
    return (segment[:, None] ^ errors[remainder[segment]]) >> np.uint64(11)


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints, and the row each key belongs to. Any two
    fingerprints that differ in at most three bits have a key in common."""
    u = np.uint64

    def cut(low: int, size: int) -> np.ndarray:
        return prints >> u(low) & u((1 << size) - 1)

    first, second, rest = cut(0, 23), cut(23, 23), cut(46, 18)
    near_first, near_second = codewords(first), codewords(second)
    found = [
        rest[:, None] << u(12) | near_first,
        rest[:, None] << u(12) | near_second,
        first[:, None] << u(12) | near_second,
        second[:, None] << u(12) | near_first,
    ]
    halves = [(cut(0, 12), cut(12, 11)), (cut(23, 12), cut(35, 11)), (cut(46, 9), cut(55, 9))]
    found += [(a << u(21) | b << u(9) | c)[:, None] for a, b, c in product(*halves)]
    keys = np.hstack([part | u(kind << 40) for kind, part in enumerate(found)])
    fresh = np.ones(keys.shape, bool)
    for kind in range(4):  # a lone codeword fills six columns
        at = 6 * kind
        fresh[:, at + 1 : at + 6] = (keys[:, at + 1] != keys[:, at])[:, None]
    return keys[fresh], np.nonzero(fresh)[0]


def forest(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Positions of links that connect what the close pairs of ``prints``
    connect, at most one less than there are fingerprints."""
    links, left = [], np.arange(len(prints))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            found, left = left[near], left[~near]
            links += [(at, other) for other in found]
            reached.extend(found)
    return links


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The columns of key-sorted batches, cut so that no key is split."""
    rest = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(columns[0]):
            continue
        if rest:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        last = np.searchsorted(columns[0], columns[0][-1])
        yield tuple(c[:last] for c in columns)
        rest = [c[last:] for c in columns]
    if rest:
        yield tuple(rest)


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` between rows of ``prints(id, fingerprint)`` that connect
    all fingerprints at most three bits apart. Fingerprints must be distinct:
    what shares a key is then limited by how many values can lie so close
    together, not by how many rows have them."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                values = part.column(1).to_numpy().view(np.uint64)
                keys, rows = candidate_keys(values)
                columns = [keys.view(np.int64), part.column(0).to_numpy()[rows], values[rows].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "id", "fingerprint"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, ids, values in _grouped(batches):
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
            stops = np.r_[starts[1:], len(key)]
            values = values.view(np.uint64)
            found = []
            for start, stop in zip(starts[stops - starts > 1], stops[stops - starts > 1]):
                found += [(ids[start + a], ids[start + b]) for a, b in forest(values[start:stop])]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (
        prints.select("id", "fingerprint")
        .mapInArrow(keyed, "key long, id long, fingerprint long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(linked, "a long, b long")
    )


def near_duplicates(docs: DataFrame, length: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits and ``component_id`` the smallest
    doc_id that links of at most three differing bits reach. Texts that are
    null, empty or blank have fingerprint 0 and link like any other. Rows
    repeated under one doc_id give equal rows; a row without doc_id takes the
    component of its fingerprint but connects nothing. Other columns of
    ``docs`` are not read."""
    prints = materialize(fingerprints(docs, length), "fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-classes")
    found = connected_components(close_pairs(classes.where("id is not null")))
    named = classes.join(found, classes.id == found.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, length: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the document with the
    smallest id of each class stays, once. Rows without an id can't be told
    apart, so they are not compared and stay."""
    found = near_duplicates(docs.where("doc_id is not null"), length)
    ids = found.where("doc_id = component_id").select("doc_id").distinct().hint("merge")  # as large as the corpus
    kept = docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))
