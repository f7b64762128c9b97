"""The tree of common beginnings of conversations."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.mixing import word_count
from tarmac.llm.saving import saved

#: Conversations that one task sorts and walks, about.
SHARD = 100_000
#: Conversations looked at per shard to find where shards part.
_DRAWS = 30
#: Bytes that stand for a turn in a path.
_TURN = 16

_PART = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
         "words long, mark int, parent_mark int, ends array<long>")


class PrefixTree(NamedTuple):
    """``nodes`` has a row per node. ``ends`` says which conversations end at a node: their ids, ascending, in runs of bounded length."""

    nodes: DataFrame
    ends: DataFrame


class Skeleton:
    """The tree of the paths at which shards part: the only nodes that several shards can have a share in."""

    def __init__(self, splitters: list[bytes]):
        self.children: list[dict[bytes, int]] = [{}]
        self.parents = [-1]
        for path in splitters:
            at = 0
            for i in range(0, len(path), _TURN):
                turn = path[i : i + _TURN]
                if turn not in self.children[at]:
                    self.children[at][turn] = len(self.parents)
                    self.parents.append(at)
                    self.children.append({})
                at = self.children[at][turn]


def _shared(one: bytes, other: bytes) -> int:
    """The number of first turns that two paths have in common."""
    most = min(len(one), len(other)) // _TURN
    return next((d for d in range(most) if one[d * _TURN : (d + 1) * _TURN] != other[d * _TURN : (d + 1) * _TURN]), most)


def _paths(conversations: DataFrame, id_col: str, turns_col: str) -> DataFrame:
    """Each conversation as its id, a digest per turn, one after another, and the words of every turn."""
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    digest = lambda t: F.left(F.sha2(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256), F.lit(2 * _TURN))
    turns = F.coalesce(F.col(f"`{turns_col}`"), F.array())
    return conversations.where(F.col(f"`{id_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: word_count(t["text"])).alias("words"))


def _splitters(paths: DataFrame, shards: int, n: int) -> list[tuple[bytes, int]]:
    """Where shards part: the shortest paths, and among equal paths the ids, that tell drawn neighbours apart."""
    drawn = sorted((bytes(r.path), r.id) for r in paths.sample(min(1.0, _DRAWS * shards / n), seed=1).select("path", "id").collect())
    found = set()
    for k in range(1, shards):
        if 0 < (at := k * len(drawn) // shards):
            (before, _), (path, low) = drawn[at - 1], drawn[at]
            found.add((path, low) if before == path else (path[: (_shared(before, path) + 1) * _TURN], -(1 << 63)))
    return sorted(found)


def _walk(shard: pa.Table, skeleton: Skeleton) -> pa.Table:
    """All nodes of the conversations in a shard. Those of the skeleton, with a mark, are shares that others complete."""
    shard = shard.sort_by([("path", "ascending"), ("id", "ascending")])
    parent, depth, words, mark, low, n, children, leaves, spared, ends = nodes = [[] for _ in range(10)]

    def open_node(*values):
        for column, value in zip(nodes, (*values, 1 << 63, 0, 0, 0, 0, [])):
            column.append(value)
        return len(parent) - 1

    branch, last = [open_node(-1, 0, 0, 0)], b""
    for path, key, counts in zip(*(shard[c].to_pylist() for c in ("path", "id", "words"))):
        del branch[_shared(last, path) + 1 :]
        for d in range(len(branch) - 1, len(path) // _TURN):
            known = skeleton.children[mark[branch[-1]]] if mark[branch[-1]] >= 0 else {}
            branch.append(open_node(branch[-1], d + 1, counts[d], known.get(path[d * _TURN : (d + 1) * _TURN], -1)))
        ends[branch[-1]].append(key)
        last = path
    # Nodes were opened before those below them, so the way back adds up whole subtrees.
    for i in reversed(range(len(parent))):
        up = parent[i]
        n[i] += len(ends[i])
        low[i] = min([low[i], *ends[i][:1]])
        if mark[i] < 0:
            leaves[i] += not children[i]
            spared[i] += (n[i] - 1) * words[i]
            children[up], leaves[up], spared[up] = children[up] + 1, leaves[up] + leaves[i], spared[up] + spared[i]
        if up >= 0:
            n[up], low[up] = n[up] + n[i], min(low[up], low[i])
    above = [mark[p] if p >= 0 else -1 for p in parent]
    columns = [low, depth, [low[p] if p >= 0 and m < 0 else None for p, m in zip(parent, above)], n, children, leaves, spared, words, mark, above, ends]
    kinds = [pa.int64()] * 8 + [pa.int32()] * 2 + [pa.list_(pa.int64())]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)],
                    ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words", "mark", "parent_mark", "ends"])


def _complete(parts: DataFrame, skeleton: Skeleton) -> DataFrame:
    """The nodes of the skeleton: their shares added up, then each subtree from below. As many rows as the skeleton has nodes."""
    shares = parts.where("mark >= 0").groupBy("mark").agg(
        F.min("conv_id"), F.min("depth"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"), F.max("words"))
    nodes = {r[0]: list(r[1:]) for r in shares.collect()}
    for mark in sorted(nodes, reverse=True):
        _, _, n, children, leaves, spared, words = node = nodes[mark]
        node[4:6] = leaves + (children == 0), spared + (n - 1) * words
        if mark:
            up = nodes[skeleton.parents[mark]]
            up[3:6] = up[3] + 1, up[4] + node[4], up[5] + node[5]
    rows = [(mark, *node[:2], nodes[skeleton.parents[mark]][0] if mark else None, *node[2:6]) for mark, node in nodes.items()]
    return parts.sparkSession.createDataFrame(
        rows, "mark int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")


def prefix_tree(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> PrefixTree:
    """Every sequence of turns with which a conversation begins, and what sharing it would save.

    Conversations are rows with an integer id and an array of structs with ``role`` and ``text``. A node stands for
    a distinct sequence of first turns, and is named by its ``depth`` (number of turns; 0 for the root) and
    ``conv_id``, the smallest id among the ``n_convs`` conversations that begin with it. ``nodes`` also has
    ``parent_conv_id`` (null for the root), ``n_children``, ``n_leaves`` (nodes without children at or below it) and
    ``saved_tokens``: the words that need not be read again if every turn at or below the node is read once.

    A null role or text counts as empty, null turns as none; rows without id are left out, repeated rows count
    each, other columns are ignored, and an empty table has no nodes. A conversation is never divided: it must fit a task.

    Conversations are sorted in shards of about ``SHARD``, copies too. Only what lies on a path at which two shards part
    can concern several of them; these few paths are sent to all tasks, and their nodes are added up from the shards.
    """
    spark = conversations.sparkSession
    paths = saved(_paths(conversations, id_col, turns_col), "conversation-paths")
    n = paths.count()
    splitters = _splitters(paths, max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // SHARD)), n) if n else []
    sent = spark.sparkContext.broadcast((splitters, Skeleton([path for path, _ in splitters])))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch["path"].to_pylist(), batch["id"].to_pylist())
            yield batch.append_column("shard", pa.array([bisect_right(sent.value[0], k) for k in keys], pa.int32()))

    dealt = paths.mapInArrow(deal, "id long, path binary, words array<long>, shard int")
    parts = saved(dealt.groupBy("shard").applyInArrow(lambda shard: _walk(shard, sent.value[1]), _PART), "tree-parts")
    top = F.broadcast(_complete(parts, sent.value[1])) if n else parts.select("mark", *_NODE).limit(0)
    upper = top.select(F.col("mark").alias("parent_mark"), F.col("conv_id").alias("_upper"))
    own = parts.where("mark < 0").join(upper, "parent_mark", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_upper"))
    ended = parts.where(F.size("ends") > 0).join(top.select("mark", F.col("conv_id").alias("_named")), "mark", "left")
    return PrefixTree(own.select(_NODE).unionByName(top.select(_NODE)),
                      ended.select(F.coalesce("_named", "conv_id").alias("conv_id"), "depth", F.col("ends").alias("ids")))


_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def ends_digest(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the comma-joined ids that end at each node, as ``ends_sha256``. Runs are read one by one, so a list may have any length."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        names = ["conv_id", "depth", "ends_sha256"]
        for batch in batches:
            done = []
            for *here, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if here == node:
                    sha.update(b",")
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = here, hashlib.sha256()
                sha.update(",".join(map(str, ids)).encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, sha.hexdigest())], names)

    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("ids")[0])
    return ordered.select("conv_id", "depth", "ids").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")
