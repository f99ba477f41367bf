"""SentencePiece encoding and decoding of whole text columns.

A text is cut into the pieces of a vocabulary whose log scores add up highest
(unigram model, Viterbi search). All places where a piece could stand are found
by walking a double-array trie from every character at once. A character that no
piece covers is written as its UTF-8 bytes. No piece reaches from a word into
the space after it, so a batch is cut once for each different word."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corescope.llm import textbytes as tb

MARKER = "▁"  # stands for a space in a vocabulary
#: How far an uncovered character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
MODEL_FILE = "piece_bpe_32k.model"


def double_array(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trie in three arrays. From state ``s`` the byte ``b`` leads to state
    ``t = base[s] + b`` if ``owner[t] == s``; ``piece[t]`` is the piece that
    ends there, or -1."""
    tree: dict = {}
    for text, number in pieces.items():
        node = tree
        for byte in text:
            node = node.setdefault(byte, {})
        node[-1] = number
    base, owner, piece = [0], [0], [-1]
    waiting = deque([(0, tree)])
    begin = [1] * 257  # where the search for room starts, by number of children
    while waiting:
        state, node = waiting.popleft()
        piece[state] = node.pop(-1, -1)
        if not node:
            continue
        at, most = begin[len(node)], max(node)
        while True:
            short = at + most + 1 - len(owner)
            if short > 0:
                base += [0] * short
                owner += [-1] * short
                piece += [-1] * short
            if all(owner[at + byte] < 0 for byte in node):
                break
            at += 1
        base[state] = begin[len(node)] = at
        for byte, child in node.items():
            owner[at + byte] = state
            waiting.append((at + byte, child))
    spare = [0] * 256  # a step from any state stays inside the arrays
    return np.array(base + spare, np.int32), np.array(owner + [-1] * 256, np.int32), np.array(piece + [-1] * 256, np.int32)


@dataclass
class Vocabulary:
    """Pieces as bytes, with a space where the model file has its marker."""

    texts: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: tuple[np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def build(cls, pieces: dict[int, str], scores: dict[int, float], byte_ids: list[int], size: int) -> Vocabulary:
        texts, values = [b""] * size, np.zeros(size)
        for number, piece in pieces.items():
            texts[number] = piece.replace(MARKER, " ").encode()
            values[number] = scores[number]
            if b" " in texts[number].lstrip(b" "):
                raise ValueError(f"the piece {piece!r} holds a space after a letter, which this search does not cover")
        for byte, number in enumerate(byte_ids):
            texts[number] = bytes([byte])
        return cls(texts, values, np.array(byte_ids, np.int32), double_array({texts[n]: n for n in pieces}))

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a SentencePiece model with byte pieces; by default the file
        MODEL_FILE in the folder that TOKENIZER_DIR names. Where the model
        states merge ranks in place of log scores, the piece of rank r gets the
        log probability that Zipf's law gives the r-th of all pieces."""
        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        numbers = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("the model has no byte pieces to write uncovered characters with")
        pieces = {
            n: model.id_to_piece(n) for n in numbers
            if not (model.is_byte(n) or model.is_control(n) or model.is_unknown(n) or model.is_unused(n))
        }
        scores = {n: model.get_score(n) for n in pieces}
        if all(score == round(score) for score in scores.values()):
            total = np.log(np.sum(1 / np.arange(1, len(pieces) + 1)))
            scores = {n: float(-np.log(1 - score) - total) for n, score in scores.items()}
        return cls.build(pieces, scores, byte_ids, len(numbers))

    def _places(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``start, length, piece`` of all places where a piece could stand in
        ``data``, without passing the limit of its start. Piece -1 is a
        character that no piece covers alone."""
        base, owner, piece = self.trie
        first = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        widths = np.zeros(len(data), np.int32)
        widths[first] = np.diff(np.append(first, len(data)))
        start, state, depth, found = first, np.zeros(len(first), np.int32), 0, []
        while len(start):
            following = base[state] + data[start + depth]
            there = owner[following] == state
            start, state, depth = start[there], following[there], depth + 1
            ends = piece[state] >= 0
            found.append((start[ends], np.full(int(ends.sum()), depth, np.int32), piece[state[ends]]))
            inside = start + depth < limits[start]
            start, state = start[inside], state[inside]
        starts, lengths, pieces = map(np.concatenate, zip(*found))
        covered = np.zeros(len(data), bool)
        covered[starts[lengths == widths[starts]]] = True
        bare = first[~covered[first]]
        return np.append(starts, bare), np.append(lengths, widths[bare]), np.append(pieces, np.full(len(bare), -1))

    def cut(self, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the units that start at ``begins``, one after the
        other, and how many each unit has. Of equal cuts the one whose last
        differing piece starts first is taken."""
        if not len(begins):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        sizes = np.diff(np.append(begins, len(data)))
        unit = np.repeat(np.arange(len(begins)), sizes)
        starts, lengths, pieces = self._places(data, (begins + sizes)[unit])
        ahead = starts - begins[unit[starts]]
        order = np.argsort(ahead.astype(np.uint16) if sizes.max() < 1 << 16 else ahead, kind="stable")
        starts, lengths, pieces = starts[order], lengths[order], pieces[order]
        worst = self.scores.min() - UNKNOWN_PENALTY
        scores = np.where(pieces < 0, worst, self.scores[pieces])
        origin = starts + unit[starts]  # every unit has a place of its own behind its last byte
        target = origin + lengths
        best, came = np.full(len(data) + len(begins), -np.inf), np.zeros(len(data) + len(begins), np.int64)
        roots = begins + np.arange(len(begins))
        best[roots] = 0
        borders = np.append(0, np.cumsum(np.bincount(ahead)))
        for low, high in zip(borders, borders[1:]):
            if low < high:
                total = best[origin[low:high]] + scores[low:high]
                better = np.flatnonzero(total > best[target[low:high]])
                best[target[low + better]] = total[better]
                came[target[low + better]] = low + better
        at, chosen = roots + sizes, []
        while len(at):
            chosen.append(came[at])
            at = origin[chosen[-1]]
            at = at[at != roots[unit[starts[chosen[-1]]]]]
        path = np.concatenate(chosen)
        path = path[np.argsort(origin[path])]
        bare = pieces[path] < 0
        times = np.where(bare, lengths[path], 1)
        inside = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        ids = np.where(np.repeat(bare, times), self.byte_ids[data[np.repeat(starts[path], times) + inside]], np.repeat(pieces[path], times))
        return ids.astype(np.int32), np.bincount(unit[starts[path]], times, len(begins)).astype(np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several texts, and where each text begins among them. As the
        vocabulary expects, a text is read as if a space stood before it."""
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 32)
        offsets = offsets + np.append(0, np.cumsum(filled))
        space = data == 32
        space[1:] &= ~space[:-1]
        space[offsets[:-1][filled]] = True
        begins = np.flatnonzero(space)
        stops = np.append(begins[1:], len(data))
        _, once, which = np.unique(tb.span_hashes(data, begins, stops), return_index=True, return_inverse=True)
        sizes = (stops - begins)[once]
        ids, counts = self.cut(data[_ranges(begins[once], sizes)], np.cumsum(sizes) - sizes)
        found = ids[_ranges((np.cumsum(counts) - counts)[which], counts[which])]
        return found, np.append(0, np.cumsum(counts[which]))[np.searchsorted(begins, offsets)]

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids. Control pieces are passed over, and bytes that
        form no character become the replacement character."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).removeprefix(b" ").decode("utf-8", "replace")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def encode(docs: DataFrame, vocabulary: Vocabulary, restore: bool = False) -> DataFrame:
    """``doc_id, pieces`` (an array of ids) for every row of ``docs``. An empty
    text has no pieces and a null text a null array. With ``restore`` there is
    also ``text``, decoded from the pieces on the spot. Other columns are not
    read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tb.slices(batches):
            ids, begins = vocabulary.encode(data, offsets)
            absent = batch.column("text").is_null()
            found = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids), mask=absent)
            columns = {"doc_id": batch.column("doc_id"), "pieces": found}
            if restore:
                texts = [None if gone else vocabulary.decode(ids[a:b]) for gone, a, b in zip(absent.to_pylist(), begins, begins[1:])]
                columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, pieces array<int>" + ", text string" * restore
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, pieces, text`` for every row of ``encoded(doc_id, pieces)``:
    the very text that was encoded, null for a null array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [vocabulary.decode(row.values.to_numpy()) if row.is_valid else None for row in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, pieces array<int>, text string")
