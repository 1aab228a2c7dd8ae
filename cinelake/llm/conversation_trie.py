"""The prefix trie of conversations: which beginnings they share, and what a prompt cache would save.

Distinct conversations are dealt out by range of their turns, so that each shard
holds neighbours in the trie.  A shard packs its part into a double array and
sums up each subtree.  Only the nodes above a cut between shards lie in several
of them.  Each of those counts once, in the first shard that has it, so that all
its figures are plain sums over shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.double_array import ROOT, DoubleArray
from cinelake.llm.storage import size_checked, store
from cinelake.llm.words import mix
from cinelake.session import ship_package

#: About so many turns make a shard, which one task holds.
TURNS_A_SHARD = 500_000

_NODES = (
    "node long, depth long, parent long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, shared boolean")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each path, over its pieces of text in turn."""
    path, digest = None, hashlib.sha256()
    out = lambda: pa.RecordBatch.from_pydict({"path_id": pa.array([path], pa.int64()), "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for key, ids in zip(batch["path_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if key != path:
                if path is not None:
                    yield out()
                path, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if path is not None:
        yield out()


def distinct_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each distinct conversation as a path of turn hashes: path_id, path, n_convs, conv_id (the least) and ends_sha256."""
    turn = F.struct("turn", F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("hash"),
                    F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("chars"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    path = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["hash"].alias("hash"), t["chars"].alias("chars")))
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path")).withColumn("path_id", F.xxhash64("path"))

    # Copies are counted in slices of neighbouring ids, so that many copies are few rows where they meet.
    pieces = store(paths.groupBy("path_id", F.floor(F.col("conv_id") / 4096).alias("slice")).agg(
        F.first("path").alias("path"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids")))
    ends = pieces.select("path_id", "slice", "ids").repartition("path_id").sortWithinPartitions("path_id", "slice").mapInArrow(
        _digests, "path_id long, ends_sha256 string")
    found = pieces.groupBy("path_id").agg(F.first("path").alias("path"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return found.join(ends, "path_id")


def _common(one: str, other: str) -> Column:
    """How many turns two paths share from the start; -1 without another path."""
    differs = F.array_position(F.zip_with(one, other, lambda a, b: a.eqNullSafe(b)), F.lit(False))
    return F.coalesce(F.when(differs == 0, F.size(one)).otherwise(differs - 1), F.lit(-1)).cast("int")


def _cuts(paths: DataFrame) -> dict[int, tuple[int, int, int, int]]:
    """For each shard its first path and how many turns of it lie in the shard before; its last, and how many lie in the one after."""
    edge = paths.groupBy("shard").agg(F.min(F.struct("path", "path_id")).alias("a"), F.max(F.struct("path", "path_id")).alias("b"))
    order = Window.orderBy("shard")
    edge = edge.select("shard", "a", "b", F.lag("b.path").over(order).alias("before"), F.lead("a.path").over(order).alias("after"))
    rows = edge.select("shard", "a.path_id", _common("before", "a.path"), "b.path_id", _common("after", "b.path")).collect()
    return {r[0]: tuple(r[1:]) for r in rows}


def _dense(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number the distinct turns from 0, the first ones of all conversations first."""
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = np.argsort(place, kind="stable")
    _, first, at = np.unique(hashes[order], return_index=True, return_inverse=True)
    number = np.empty(len(first), np.int64)
    number[np.argsort(first)] = np.arange(len(first))
    labels = np.empty(len(hashes), np.int64)
    labels[order] = number[at]
    return labels


def _nodes(cuts: dict[int, tuple[int, int, int, int]]):
    """All nodes of one shard, with figures over the part of their subtrees that lies in it."""
    def nodes(table: pa.Table) -> pa.Table:
        first, before, last, after = cuts[table["shard"][0].as_py()]
        path_id, n, conv = (table[x].to_numpy() for x in ("path_id", "n_convs", "conv_id"))
        paths = table["path"].combine_chunks()
        lengths, turns = paths.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), paths.flatten()
        hashes, chars = turns.field("hash").to_numpy().view(np.uint64), turns.field("chars").to_numpy()
        labels = _dense(hashes, lengths)
        trie = DoubleArray(labels, lengths)

        size = len(trie.check)
        key, least, end = np.zeros(size, np.uint64), np.full(size, np.iinfo(np.int64).max), np.full(size, -1)
        depth, members, text, children, leaves, saved = np.zeros((6, size), np.int64)
        earlier, later, inner = np.zeros((3, size), bool)  # also in the shard before, in the one after, has children
        members[ROOT], least[ROOT], earlier[ROOT], later[ROOT] = n.sum(), conv.min(), before >= 0, after >= 0
        end[ROOT] = np.flatnonzero(lengths == 0).max(initial=-1)
        starts = np.cumsum(lengths) - lengths
        for d, (rows, slots) in enumerate(trie.walk(labels, lengths), 1):
            turn = starts[rows] + d - 1
            key[slots] = mix(key[trie.check[slots]] * np.uint64(0x9E3779B97F4A7C15) + hashes[turn] + np.uint64(1))
            depth[slots], text[slots] = d, chars[turn]
            np.add.at(members, slots, n[rows])
            np.minimum.at(least, slots, conv[rows])
            end[slots[lengths[rows] == d]] = rows[lengths[rows] == d]
            earlier[slots[path_id[rows] == first]] = d <= before
            later[slots[path_id[rows] == last]] = d <= after

        for slots in trie.levels[::-1]:
            leaves[slots] += ~inner[slots] & ~later[slots]
            saved[slots] += (members[slots] - ~earlier[slots]) * text[slots]
            if slots[0] != ROOT:
                up = trie.check[slots]
                inner[up] = True
                for total, part in ((children, ~earlier), (leaves, leaves), (saved, saved)):
                    np.add.at(total, up, part[slots])

        at = np.concatenate(trie.levels)
        up, shared = trie.check[at], earlier | later
        return pa.table({
            "node": key[at].view(np.int64), "depth": depth[at], "parent": pa.array(key[up].view(np.int64), mask=~shared[up] | (at == ROOT)),
            "conv_id": least[at], "parent_conv_id": pa.array(least[up], mask=shared[up] | (at == ROOT)),
            "n_convs": members[at], "n_children": children[at], "n_leaves": leaves[at], "saved_tokens": saved[at],
            "ends_sha256": table["ends_sha256"].take(pa.array(end[at], mask=end[at] < 0)), "shared": shared[at]})

    return nodes


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations (conv_id, turn, role, text), a row for each node.

    A node is a distinct sequence of first turns; the root has none.  Its members
    are the conversations that start with it.  Returns conv_id (the least
    member), depth, parent_conv_id, n_convs (members), n_children, n_leaves
    (childless nodes below, or itself), saved_tokens (characters that need no
    second reading when each node below is read once, itself included) and
    ends_sha256: a digest of the ids, in order, of members without further turns.

    Turns are ordered by ``turn``, null first; equal ones by a hash.  A null role
    or text counts as empty.  Rows without a conv_id are left out.
    ``conversations`` may name more conversations (conv_id), which have no turns.
    """
    ship_package(turns.sparkSession)
    paths = store(distinct_paths(turns, conversations))
    n_turns = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    paths = store(paths.repartitionByRange(max(1, -(-n_turns // TURNS_A_SHARD)), "path").withColumn("shard", F.spark_partition_id()))
    nodes = store(paths.groupBy("shard").applyInArrow(_nodes(_cuts(paths)), _NODES))

    shared = store(nodes.where("shared").groupBy("node").agg(
        *(F.max(x).alias(x) for x in ("depth", "parent")), F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256")))
    names = size_checked(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    nodes = nodes.where("not shared").drop("shared").unionByName(shared).join(names, "parent", "left")
    return nodes.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
