"""Trie of the beginnings that conversations share.

A node is a distinct sequence of first turns. Its digest combines those of its turns
and their positions, so every conversation gives the digests of all its beginnings
in one running pass, and equal digests are counted like any other key.

Sums over subtrees come from node tables. A table is a minimal perfect hash over the digests
of a shard: every node has a slot in flat arrays, and so has its parent. The deepest nodes
hand their sums to their parents' slots first. A shard holds whole subtrees with few
conversations; the nodes above, which many conversations share, are few themselves and
form the last table. Beginnings of a single conversation need no table."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corescope.operators.ordered import numbered_in_order
from corescope.sources.tables import materialize

#: Nodes with more conversations stand above the shards. Where they would be more than MAX_TOP, only
#: those with still more conversations do.
MANY, MAX_TOP = 5000, 1_000_000
#: Nodes that a shard holds on average.
SHARD = 50_000
#: Turns of a conversation that one task puts in order.
STRETCH = 4096
#: Ids that are joined to one text before they are hashed.
ID_BITS = 12


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, position, role, text`` for ``turns(conv_id, turn, role, text)``, numbered from 1 in
    each conversation by ``turn``, null first, then by role and text. A null role or text becomes
    empty; rows without conv_id belong to no conversation and are left out."""
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.timestamp_seconds("turn").alias("at"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    return numbered_in_order(rows, ["conv_id"], ["at", "role", "text"], "position", STRETCH).select("conv_id", "position", "role", "text")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, up_a, up_b, bytes, last`` for every beginning of every conversation:
    its digest ``a, b`` and that of the beginning one turn shorter."""
    sha = F.sha2(F.concat_ws(":", F.col("position").cast("string"), F.length("role").cast("string"), "role", "text"), 256)
    half = lambda at: F.conv(F.substring(sha, at, 15), 16, 10).cast("long")
    turns = turns.select("conv_id", F.col("position").alias("depth"), half(1).alias("ha"), half(16).alias("hb"), F.octet_length("text").cast("long").alias("bytes"))
    root = conversations.select("conv_id").distinct().select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "ha", "hb", "bytes")])
    rows = turns.unionByName(root).withColumn("stretch", F.floor(F.col("depth") / STRETCH))
    near = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    rows = rows.select("*", F.bit_xor("ha").over(near).alias("a"), F.bit_xor("hb").over(near).alias("b"), F.lead("depth").over(near).isNull().alias("end"))
    ends = rows.where("end").select("conv_id", "stretch", "a", "b")
    before, after = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("conv_id").orderBy("stretch")
    carried = ends.select(
        "conv_id", "stretch", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"c{c}") for c in "ab"], F.lead("stretch").over(after).isNull().alias("final")
    )
    a, b = F.col("a").bitwiseXOR(F.col("ca")), F.col("b").bitwiseXOR(F.col("cb"))
    return rows.join(carried, ["conv_id", "stretch"]).select(
        "conv_id", "depth", a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("ha")).alias("up_a"), b.bitwiseXOR(F.col("hb")).alias("up_b"),
        "bytes", (F.col("end") & F.col("final")).alias("last"),
    )


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Another even spread of the digests for each level."""
    x = keys[:, 0] ^ (keys[:, 1] * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64(level * 0xD1B54A32D192ED03 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class NodeTable:
    """Minimal perfect hash of ``n`` distinct digests: each has a slot of its own from 0 to n - 1.

    On each level the digests that hit a place alone get the next slots; the others go on to the next level."""

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[np.ndarray] = []
        left, slots = keys, 0
        while len(left):
            at = (_mixed(left, len(self.levels)) % np.uint64(2 * len(left))).astype(np.int64)
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            if not alone.any() and len(self.levels) > 64:
                raise ValueError("equal digests in a node table")
            self.levels.append(np.where(alone, slots + np.cumsum(alone) - 1, -1))
            slots += int(alone.sum())
            left = left[~alone[at]]
        self.keys = np.zeros_like(keys)
        self.keys[self._slots(keys)] = keys

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        found, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, places in enumerate(self.levels):
            slot = places[(_mixed(keys[open_], level) % np.uint64(len(places))).astype(np.int64)]
            found[open_] = slot
            open_ = open_[slot < 0]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each digest, -1 for those that are not in the table."""
        slots = self._slots(keys)
        return np.where((slots >= 0) & (self.keys[slots] == keys).all(axis=1), slots, -1) if len(self.keys) else np.full(len(keys), -1)


#: What nodes outside a table hand to a node in it: children, their conversations, leaves and savings below.
SUMS = "children", "members", "leaves", "saved"
NODE = "a long, b long, up_a long, up_b long, conv_id long, depth long, n_convs long, ends long, bytes long"


def _summed(table: pa.Table) -> pa.Table:
    """The nodes of a table with sums over their subtrees, and whether the parent stands in another table."""
    columns = {c: table[c].to_numpy() for c in table.schema.names if c != "shard"}
    digests = [np.stack([columns[a], columns[b]], axis=1).astype(np.uint64) for a, b in (("a", "b"), ("up_a", "up_b"))]
    nodes = NodeTable(digests[0])
    slot, parent = nodes.find(digests[0]), nodes.find(digests[1])
    if len(np.unique(slot)) < len(slot) or slot.min() < 0:
        raise ValueError("two nodes in one slot")
    parent[columns["depth"] == 0] = -1
    flat = {name: np.zeros(len(slot), np.int64) for name in (*columns, "up")}
    for name, values in (*columns.items(), ("up", parent)):
        flat[name][slot] = values
    up, depth, (children, members, leaves, saved) = flat["up"], flat["depth"], (flat[name] for name in SUMS)
    inside = np.flatnonzero(up >= 0)
    np.add.at(children, up[inside], 1)
    np.add.at(members, up[inside], flat["n_convs"][inside])
    single = flat["n_convs"] - flat["ends"] - members  # each conversation that goes on alone is a child with one leaf
    children += single
    leaves += single + (children == 0)
    saved += (flat["n_convs"] - 1) * flat["bytes"]
    inside = inside[np.argsort(-depth[inside], kind="stable")]
    for level in np.split(inside, np.flatnonzero(np.diff(depth[inside])) + 1):
        np.add.at(leaves, up[level], leaves[level])
        np.add.at(saved, up[level], saved[level])
    return pa.table({**{c: flat[c] for c in columns if c != "members"}, "outside": up < 0})


def _sums(nodes: DataFrame) -> DataFrame:
    schema = f"{NODE}, {', '.join(f'{name} long' for name in SUMS if name != 'members')}, outside boolean"
    return nodes.groupBy("shard").applyInArrow(_summed, schema)


def _end_hashes(prefixes: DataFrame) -> DataFrame:
    """``a, b, ends_sha256``: SHA-256 of the ascending ids, parted by commas, of the conversations that end at a node."""
    texts = prefixes.where("last").groupBy("a", "b", F.shiftright("conv_id", ID_BITS).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if node == (a, b):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({c: pa.array([r[i] for r in done], t) for i, (c, t) in enumerate(fields)})
            done = []
        if node:
            yield pa.RecordBatch.from_pydict({c: pa.array([v], t) for (c, t), v in zip(fields, (*node, state.hexdigest()))})

    fields = ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())
    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "range").select("a", "b", "ids").mapInArrow(hashed, "a long, b long, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns(conv_id, position, role, text)``, as ``in_order``
    gives them; ``conversations(conv_id)`` adds some that may have no turns.

    ``conv_id`` is the smallest conversation that begins with the node's ``depth`` turns, and
    ``parent_conv_id`` that of its parent; both name a node together with its depth. ``n_convs`` counts the
    conversations, ``n_children`` the different ways to go on and ``n_leaves`` the nodes in the subtree where none
    goes on. ``saved_tokens`` are the bytes of text in the subtree that need not be read again when every
    beginning is read once. ``ends_sha256`` identifies the conversations that end at the node.
    Without any conversation the result is empty. Other columns are not read."""
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select(F.col("conv_id").cast("long")))
    prefixes = materialize(_prefixes(turns, ids.where("conv_id is not null")), "prefixes")
    same = F.min(F.struct("up_a", "up_b", "depth", "bytes"))
    nodes = prefixes.groupBy("a", "b").agg(
        same.alias("one"), F.max(F.struct("up_a", "up_b", "depth", "bytes")).alias("other"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("last").alias("ends"),
    )
    verified = F.when(F.col("one") == F.col("other"), F.col("one")).otherwise(F.raise_error(F.lit("two beginnings with one digest")).cast("struct<up_a:long,up_b:long,depth:long,bytes:long>"))
    nodes = materialize(nodes.withColumn("one", verified).select("a", "b", "one.*", "conv_id", "n_convs", "ends"), "prefix-nodes")
    many = max(MANY, prefixes.count() // MAX_TOP)
    top = F.col("n_convs") > many
    shared = nodes.where("n_convs > 1 or depth = 0").select(*[c.split()[0] for c in NODE.split(", ")], *[F.lit(0).cast("long").alias(c) for c in SUMS])
    # every subtree below the top goes to one shard: the one of its highest node, which all its conversations pass
    above = F.broadcast(nodes.where(top).select("a", "b"))  # at most MAX_TOP nodes
    first = prefixes.where("depth > 0").join(above, ["a", "b"], "left_anti").groupBy("conv_id").agg(F.min_by(F.struct("a", "b"), "depth").alias("first"))
    below = shared.where(~top & (F.col("depth") > 0)).join(first, "conv_id")
    shards = -(-nodes.where("n_convs > 1").count() // SHARD) or 1
    below = below.withColumn("shard", F.pmod(F.xxhash64("first"), F.lit(shards))).drop("first")
    below = materialize(_sums(below), "prefix-shards")
    handed = below.where("outside").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("children"), F.sum("n_convs").alias("members"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )
    upper = shared.where(top | (F.col("depth") == 0)).drop(*SUMS).join(handed, ["a", "b"], "left").fillna(0, list(SUMS))
    alone = nodes.where("n_convs = 1 and depth > 0").select(
        *[c.split()[0] for c in NODE.split(", ")], (1 - F.col("ends")).alias("children"), F.lit(1).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")
    )
    found = _sums(upper.withColumn("shard", F.lit(0))).unionByName(below).drop("outside").unionByName(alone)
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"))
    none = hashlib.sha256().hexdigest()
    return (
        found.join(parents, ["up_a", "up_b", "depth"], "left").join(_end_hashes(prefixes), ["a", "b"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
        )
    )
