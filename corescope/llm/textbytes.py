"""Words, lines and characters of whole Arrow batches of text at once.

Texts stay in the UTF-8 buffer that Arrow delivers. Functions take ``data``, the
bytes of several texts end to end, and ``offsets``, where each text begins and
the last one ends; positions of words and lines are positions in ``data``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text worked on at a time; a longer text is worked on alone.
SLICE = 1 << 20
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``size`` bytes of text: the rows, ``data`` and
    ``offsets``. A null text is an empty one."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        _, ends, held = texts.buffers()
        offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            stop = min(stop, len(texts))
            yield batch.slice(at, stop - at), data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at]
            at = stop


def keep_texts(docs: DataFrame, decide: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, for whose ``text`` the
    marks that ``decide(data, offsets)`` returns are true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            yield batch.filter(pa.array(decide(data, offsets)))

    return docs.mapInArrow(run, docs.schema)


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``marks``, one for each position, over every text."""
    total = np.zeros(len(marks) + 1, np.float64 if marks.dtype.kind == "f" else np.int64)
    np.cumsum(marks, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of the text that holds each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the runs without ASCII white space."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    borders = offsets[1:-1]
    cut = borders[inside[borders] & inside[borders + 1]]  # one text ends and the next begins inside a run
    starts[cut] = stops[cut] = True
    return np.flatnonzero(starts), np.flatnonzero(stops)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the lines that hold a byte, without their end mark."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    following = np.append(breaks, len(data))[np.searchsorted(breaks, starts)]
    stops = np.minimum(following, offsets[text_of(starts, offsets) + 1])
    held = stops > starts
    return starts[held], stops[held]


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    up, down = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, out=up), np.cumprod(down, out=down)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits of the result depend on all of theirs."""
    values = (values ^ values >> np.uint64(32)) * _MIX
    return values ^ values >> np.uint64(29)


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges. They depend on the bytes alone, so they
    agree between batches and machines."""
    up, down = _powers(1 << int(len(data) + 1).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mixed((total[stops] - total[starts]) * down[starts])


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points, and where each text begins among them."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    first = np.zeros(len(data) + 1, np.int64)
    np.cumsum(data & 0xC0 != 0x80, out=first[1:])
    return points, first[offsets]


def repeated(values: np.ndarray) -> np.ndarray:
    """Marks the values that occur twice or more."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), bool)
    return twice[np.minimum(np.searchsorted(twice, values), len(twice) - 1)] == values
