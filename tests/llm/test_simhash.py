import random

import numpy as np
import pytest
import xxhash

from corescope.llm import simhash
from corescope.llm.components import connected_components
from tests.llm.plain import components_of_all_pairs


def plain_fingerprint(text, length=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + length]) for i in range(len(words) - length + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_codewords_meet_at_two_errors():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 2000, dtype=np.uint64)
    for a in range(23):
        for b in range(23):
            other = words ^ np.uint64(1 << a) ^ (np.uint64(1 << b) if a != b else np.uint64(0))
            near, far = simhash.codewords(words), simhash.codewords(other)
            assert (near[:, :, None] == far[:, None, :]).any(axis=(1, 2)).all()


def test_keys_meet_at_three_errors():
    rng = np.random.default_rng(2)
    for _ in range(3000):
        one = rng.integers(0, 1 << 63, 1, dtype=np.uint64)
        other = one.copy()
        for bit in rng.integers(0, 64, 3):
            other ^= np.uint64(1) << np.uint64(bit)
        assert set(simhash.candidate_keys(one)[0]) & set(simhash.candidate_keys(other)[0])


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "Ä b\tC d e f", "a b c " * 50_000])
def test_fingerprint_matches_plain_version(text):
    got = simhash.fingerprint((text or "").encode(), 3) % (1 << 64)
    assert got == plain_fingerprint(text)


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(400)}" for _ in range(300)]
    texts = [None, "", "  ", "short", "Short"]
    for _ in range(120):
        words = list(base) if rng.random() < 0.7 else [f"x{rng.randrange(99)}" for _ in range(9)]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"y{rng.randrange(9)}"
        texts.append(" ".join(words))
    rows = [(i * 7 % 1000, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-2:] + [(None, "short", None, None)], "doc_id long, text string, fingerprint string, component_id int")
    got = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t, _, _ in rows}
    want = components_of_all_pairs(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(got) == len(rows) + 3
    for row in got:
        if row.doc_id is None:
            assert row.component_id == want[21]
        else:
            assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", want[row.doc_id])


def test_no_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_long_chain_and_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7), (None, 3), (260, 259), (6, 260)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 100 for i in range(101, 161)} | {i: 5 for i in [6, *range(200, 261)]}
