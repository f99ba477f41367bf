"""Trie of conversation beginnings against a plain version that lists every beginning."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from corescope.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, a string, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """Rows of ``build_trie`` for ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    rows = []
    for node, ids in members.items():
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below[node] if n)
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node],
            sum(not children[n] for n in below[node]), saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def found(spark, rows, conversations=None):
    turns = prefix_trie.in_order(spark.createDataFrame(rows, TURNS))
    trie = prefix_trie.build_trie(turns, conversations)
    assert trie.columns == COLUMNS
    return sorted((tuple(r) for r in trie.collect()), key=str)


def ordered(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in conversations.items()}


@pytest.fixture(scope="module")
def rows():
    """Made-up turns: long common beginnings, equal conversations, null turns and texts, and some very long ones."""
    rng, rows = random.Random(3), []
    for conv_id in range(-40, 400):
        n = 30 if conv_id % 50 == 0 else rng.randrange(1, 7)
        for turn in range(n):
            text = "hello" if turn == 0 and conv_id % 3 else rng.choice(["a", "bé", "", None])
            rows.append((conv_id, turn if turn % 5 else turn or None, ["user", "assistant", None][turn % 3], text, "x", 1))
    rows.append((None, 1, "user", "lost", "x", 1))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("many, stretch, shard", [(5000, 4096, 50_000), (20, 8, 30), (2, 3, 5)])
def test_equals_plain_version(spark, rows, monkeypatch, many, stretch, shard):
    for name, value in (("MANY", many), ("STRETCH", stretch), ("SHARD", shard), ("ID_BITS", 3)):
        monkeypatch.setattr(prefix_trie, name, value)
    assert found(spark, rows) == plain_trie(ordered(rows))


def test_conversations_without_turns(spark):
    turns = [(1, 1, "user", "a", "", 0)]
    more = spark.createDataFrame([(1,), (7,), (7,), (None,)], "conv_id long")
    assert found(spark, turns, more) == plain_trie({1: [("user", "a")], 7: []})
    assert found(spark, [], more) == plain_trie({1: [], 7: []})
    assert found(spark, []) == []


def test_node_table_gives_each_digest_its_slot():
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(0, 1 << 60, (5000, 2)).astype(np.uint64), axis=0)
    table = prefix_trie.NodeTable(keys)
    assert sorted(table.find(keys)) == list(range(len(keys)))
    assert (table.find(keys + np.uint64(1)) == -1).all()
    with pytest.raises(ValueError):
        prefix_trie.NodeTable(np.zeros((2, 2), np.uint64))
