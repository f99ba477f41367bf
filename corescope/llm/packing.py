"""Training sequences of several lengths, packed from whole documents.

Each document is routed to the shortest context size that holds it; what is longer
than the longest size first gives sequences of its own. The sizes are packed from the
longest down. The gap behind a document is filled with the longest documents of shorter
sizes that fit, and the last bit with the beginning of one that is cut there. Sequences
are then dealt to step groups of nearly equal tokens, each with the same mix of sizes.

A partition is packed in chunks as it is read, without a shuffle. What is left of a chunk
goes to the next one, so a partition ends with one padded sequence at most."""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heapreplace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lengths of sequences, the longest first. All are powers of two, so that they fill a step.
SIZES = 2048, 1024, 512, 256, 128, 64
#: Tokens of a step group, and of what is packed at once.
STEP_TOKENS, CHUNK_TOKENS = 1 << 17, 1 << 21
#: The id behind every document.
END_ID = 1
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary expects texts to be split before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded at once, and a place where no token crosses.
SEGMENT, _BORDER = 1 << 18, re.compile(r"\S(?= \S)")


class Piece(NamedTuple):
    """Some tokens of a document: where they start in it and how many it has."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


@lru_cache(maxsize=1)
def _encoding(path: str | None) -> tiktoken.Encoding:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """Ids of a text and END_ID. Long texts are encoded in segments, to the same ids."""
    parts, at = [], 0
    while len(text) - at > SEGMENT and (border := _BORDER.search(text, at + SEGMENT)):
        parts.append(np.array(encoding.encode_ordinary(text[at : border.end()]), "<u4"))
        at = border.end()
    return np.concatenate([*parts, np.array([*encoding.encode_ordinary(text[at:]), END_ID], "<u4")])


class Stock:
    """Pieces waiting for a place. ``lengths`` has a bit set for each length there is."""

    def __init__(self) -> None:
        self.pieces: dict[int, list[Piece]] = defaultdict(list)
        self.lengths = 0

    def add(self, piece: Piece) -> None:
        self.pieces[len(piece.ids)].append(piece)
        self.lengths |= 1 << len(piece.ids)

    def _take(self, length: int) -> Piece:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.lengths ^= 1 << length
        return piece

    def longest(self, limit: int) -> Piece | None:
        """The longest piece of up to ``limit`` tokens."""
        fit = self.lengths & ((2 << limit) - 1)
        return self._take(fit.bit_length() - 1) if fit else None

    def beginning(self, length: int) -> Piece | None:
        """The first ``length`` tokens of the shortest piece; the rest of it stays."""
        if not self.lengths:
            return None
        piece, rest = self._take((self.lengths & -self.lengths).bit_length() - 1).cut(length)
        self.add(rest)
        return piece


def windows(stock: Stock) -> Iterator[list[Piece]]:
    """Full sequences from the stock. What can't fill one any more is put back."""
    while first := stock.longest(SIZES[0]):
        window, gap = [first], min(size for size in SIZES if size >= len(first.ids)) - len(first.ids)
        while gap and (piece := stock.longest(gap) or stock.beginning(gap)):
            window.append(piece)
            gap -= len(piece.ids)
        if gap:
            for piece in window:
                stock.add(piece)
            return
        yield window


def last_windows(stock: Stock) -> Iterator[list[Piece]]:
    """Sequences from the little that remains at the end; the last may be short of its length."""
    for size in [*SIZES, 0]:
        while sum(n * len(p) for n, p in stock.pieces.items()) >= max(size, 1):
            window, gap = [], size or SIZES[-1]
            while gap and (piece := stock.longest(gap) or stock.beginning(gap)):
                window.append(piece)
                gap -= len(piece.ids)
            yield window


def _tokens(window: list[Piece]) -> int:
    return sum(len(piece.ids) for piece in window)


def step_groups(packed: list[list[Piece]]) -> list[list[list[Piece]]]:
    """Sequences dealt to groups, the longest first and each to the group with the fewest tokens."""
    packed = sorted(packed, key=_tokens, reverse=True)
    groups = [[] for _ in range(max(1, round(sum(map(_tokens, packed)) / STEP_TOKENS)))]
    filled = [(0, i) for i in range(len(groups))]
    heapify(filled)
    for window in packed:
        tokens, i = filled[0]
        groups[i].append(window)
        heapreplace(filled, (tokens + _tokens(window), i))
    return groups


SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_tokens long, step_id long"
)


def _rows(groups: list[list[list[Piece]]], sequence: int, step: int) -> Iterator[pa.RecordBatch]:
    for step, group in enumerate(groups, step):
        rows = []
        for sequence, window in enumerate(group, sequence):
            offset, tokens = 0, _tokens(window)
            for p in window:
                rows.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, sequence, offset, tokens, step))
                offset += len(p.ids)
        sequence += 1
        types = [pa.binary() if field.split()[1] == "binary" else pa.int64() for field in SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [f.split()[0] for f in SCHEMA.split(", ")])


def pack(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row for each piece of a document in a sequence: ``doc_id``, ``start`` and
    ``length`` (in tokens of the document), ``ids`` (32-bit numbers, little-endian),
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence), ``sequence_tokens``
    and ``step_id``.

    ``vocabulary`` is a file of byte-pair ranks, by default VOCABULARY_FILE in the folder
    that TOKENIZER_DIR names on every machine. Each document ends with END_ID, also one
    that is null or empty, and each id lies in exactly one piece. Names of special tokens
    in a text are ordinary text. Repeated rows are packed each on its own; other columns
    are not read. A sequence has one of the SIZES, but for the last of a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, stock, packed, waiting = _encoding(vocabulary), Stock(), [], 0
        sequence = step = TaskContext.get().partitionId() << 40

        def flush(end: bool) -> Iterator[pa.RecordBatch]:
            nonlocal packed, sequence, step, waiting
            packed += windows(stock)
            packed += last_windows(stock) if end else []
            if packed:
                groups = step_groups(packed)
                yield from _rows(groups, sequence, step)
                sequence, step = sequence + len(packed), step + len(groups)
            packed, waiting = [], 0

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = token_ids(text.as_py() or "", encoding)
                rest = Piece(doc_id, len(ids), 0, ids)
                while len(rest.ids) > SIZES[0]:
                    window, rest = rest.cut(SIZES[0])
                    packed.append([window])
                stock.add(rest)
                waiting += len(ids)
                if waiting >= CHUNK_TOKENS:
                    yield from flush(False)
        yield from flush(True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
