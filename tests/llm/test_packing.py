"""Packed sequences hold every token once, and are full but for the last of a partition."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corescope.llm import packing
from corescope.sources.tables import load_table


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def ids_of(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def restored(rows):
    """Ids of every document from its pieces, which must touch and not overlap."""
    docs = defaultdict(list)
    for row in sorted(rows, key=lambda r: (str(r.doc_id), r.start)):
        assert row.start == len(docs[row.doc_id]) and row.length == len(ids_of(row)) > 0
        docs[row.doc_id] += ids_of(row)
    assert all(row.doc_tokens == len(docs[row.doc_id]) for row in rows)
    return docs


def sequences(rows):
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: r.offset):
        assert row.offset == len(found[row.sequence_id])
        found[row.sequence_id] += ids_of(row)
    assert all(row.sequence_tokens == len(found[row.sequence_id]) for row in rows)
    return found


def test_round_trip_and_padding(spark, data_root, tokenizer, monkeypatch):
    docs = load_table(spark, f"{data_root}/sf0.01", "documents").coalesce(2)
    rows = packing.pack(docs).collect()
    wanted = {d.doc_id: [*tokenizer.encode(d.text or "", add_special_tokens=False).ids, packing.END_ID] for d in docs.collect()}
    assert restored(rows) == wanted
    sizes = [len(ids) for ids in sequences(rows).values()]
    assert sum(size not in packing.SIZES for size in sizes) <= docs.rdd.getNumPartitions()
    assert sum(sizes) == sum(map(len, wanted.values()))


def test_steps_are_balanced(spark, data_root):
    rows = packing.pack(load_table(spark, f"{data_root}/sf0.01", "documents").coalesce(1)).collect()
    steps = defaultdict(dict)
    for row in rows:
        steps[row.step_id][row.sequence_id] = row.sequence_tokens
    totals = [sum(step.values()) for step in steps.values()]
    assert len(totals) > 4 and max(totals) - min(totals) <= packing.SIZES[0]
    longest = [sum(size == packing.SIZES[0] for size in step.values()) for step in steps.values()]
    assert max(longest) - min(longest) <= 1


def test_odd_rows(spark, tokenizer, monkeypatch):
    """Made-up texts: null, empty, repeated, without id, with names of special tokens, and longer than a segment."""
    long = "ab  cd\n e " * 40_000 + "x" * 5000
    data = [(1, None, 0), (2, "", 0), (3, "a b", 0), (4, "<|endoftext|> x", 0), (None, "c", 0), (5, long, 0)]
    rows = packing.pack(spark.createDataFrame(data, "doc_id long, text string, ids int").coalesce(1)).collect()
    found = restored(rows)
    assert len(long) > packing.SEGMENT
    for doc_id, text, _ in data:
        assert found[doc_id] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    sequences(rows)
    twice = packing.pack(spark.createDataFrame([(3, "a b")] * 2, "doc_id long, text string")).collect()
    assert sum(row.length for row in twice) == 6
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).collect() == []
