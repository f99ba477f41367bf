"""Plain counts of texts: words, symbols, repeated lines and repeated passages."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from corescope.llm import textbytes as tb

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Words in the windows that are looked for again in the same text.
WINDOW = 8


@dataclass
class Counts:
    """One number for each text; ``word_hashes`` and ``word_texts`` have one for each word."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_lines: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    word_hashes: np.ndarray
    word_texts: np.ndarray


def _salted(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return tb.mixed(hashes + tb.mixed(texts.astype(np.uint64) + np.uint64(1)))


def _words_in_repeats(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Marks the words inside windows that their text holds twice or more."""
    if len(hashes) < WINDOW:
        return np.zeros(len(hashes), bool)
    size = len(hashes) - WINDOW + 1
    windows = np.zeros(size, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + size]
    whole = texts[:size] == texts[WINDOW - 1 :]
    again = np.zeros(size, bool)
    again[whole] = tb.repeated(_salted(windows[whole], texts[:size][whole]))
    seen = np.zeros(len(hashes) + WINDOW, np.int64)
    seen[WINDOW : WINDOW + size] = np.cumsum(again)
    seen[WINDOW + size :] = seen[WINDOW + size - 1]
    return seen[WINDOW:] > seen[: len(hashes)]


def count(data: np.ndarray, offsets: np.ndarray) -> Counts:
    """Counts of every text. A text without words has zeros, but for its symbols and lines."""
    n = len(offsets) - 1
    starts, stops = tb.words(data, offsets)
    hashes, texts = tb.span_hashes(data, starts, stops), tb.text_of(starts, offsets)
    inside = ~tb.SPACE[data]
    first, last = tb.lines(data, offsets)
    filled = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside, out=filled[1:])
    kept = filled[last] > filled[first]
    first, last = first[kept], last[kept]
    line_texts = tb.text_of(first, offsets)
    _, distinct = np.unique(_salted(tb.span_hashes(data, first, last), line_texts), return_index=True)
    n_lines = np.bincount(line_texts, minlength=n)
    return Counts(
        n_words=np.bincount(texts, minlength=n),
        word_chars=tb.per_text(inside & (data & 0xC0 != 0x80), offsets),
        n_symbols=tb.per_text(SYMBOLS[data], offsets),
        n_lines=n_lines,
        n_dup_lines=n_lines - np.bincount(line_texts[distinct], minlength=n),
        n_repeat_words=np.bincount(texts[_words_in_repeats(hashes, texts)], minlength=n),
        word_hashes=hashes,
        word_texts=texts,
    )
