"""The prefix trie of conversations: which openings they share, and what sharing them would save.

A conversation is a path of turns. In the sorted order of all paths, those that begin
alike stand side by side, and the number of turns that two neighbours share is an edge
between them. Taken from the deepest edge to the shallowest, a union-find merges
neighbours into components, and every merge creates the node where they branch. Nodes
between two branching points have the same members and follow from the points.

Sorted paths are cut into ranges, each of which builds its own forest. A node can have
members in several ranges only if it lies on the first or the last path of its range.
These few nodes are all that is left of a forest once it is contracted; they are merged
across the ranges, and everything else stays where it was made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import record_batches
from keyflow.session import written_once

# A turn in a path: the MD5 of its role and text, and the length of its text.
TURN_BYTES = 24
NO_ENDS = hashlib.sha256().hexdigest()
BROADCAST_ROWS = 500_000

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = ", ".join(f"{name} long" for name in NODE_COLUMNS) + ", ends_sha256 string"
_FOREST = f"{_NODE}, turn_bytes long, node binary, parent binary"
_MEMBERS = pa.schema([("path", pa.binary()), ("first", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])
_FOREST_SCHEMA = pa.schema([*[(name, pa.int64()) for name in NODE_COLUMNS], ("ends_sha256", pa.string()),
                            ("turn_bytes", pa.int64()), ("node", pa.binary()), ("parent", pa.binary())])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path`` of every conversation, the path being ``TURN_BYTES`` for each turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.concat(F.md5(F.concat(F.md5(role), text)), F.lpad(F.hex(F.octet_length(text)), 16, "0"))
    entry = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").cast("long").alias("turn"), turn.alias("piece"))
    entries = turns.select("conv_id", entry.alias("entry"))
    if conversations is not None:
        entries = entries.union(conversations.select("conv_id", F.lit(None).cast(entries.schema["entry"].dataType)))
    pieces: Column = F.transform(F.sort_array(F.collect_list("entry")), lambda e: e["piece"])
    return entries.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.unhex(F.array_join(pieces, "")).alias("path"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """``path, first, n, ends``: smallest id, number, and SHA-256 of the ids of the conversations on every path.

    The ids of a path are hashed in ascending order. They reach the hash as ready-made
    text, a block per run of equal paths in a batch, so a path that very many
    conversations take costs one task a few long rows, not a row each.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path, ids = batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()
            cuts = [i for i in range(len(path)) if i == 0 or path[i] != path[i - 1]] + [len(path)]
            yield from record_batches(((path[a], ids[a], b - a, ",".join(map(str, ids[a:b])))
                                       for a, b in zip(cuts, cuts[1:])), _MEMBERS)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now = None
        for batch in batches:
            for path, first, n, text in zip(*(c.to_pylist() for c in batch.columns)):
                if now and now[0] == path:
                    now[2] += n
                    now[3].update(f",{text}".encode())
                    continue
                if now:
                    yield *now[:3], now[3].hexdigest()
                now = [path, first, n, hashlib.sha256(text.encode())]
        if now:
            yield *now[:3], now[3].hexdigest()

    schema = "path binary, first long, n long, ends string"
    runs = paths.select("path", "conv_id").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return runs.mapInArrow(blocks, schema).repartition("path").sortWithinPartitions("path", "first").mapInArrow(
        lambda batches: record_batches(hashed(batches), _MEMBERS), schema)


def shared_turns(one: bytes, two: bytes) -> int:
    """How many turns two paths begin with in common."""
    least = min(len(one), len(two))
    differing = np.frombuffer(one, np.uint8, least) != np.frombuffer(two, np.uint8, least)
    return (int(differing.argmax()) if differing.any() else least) // TURN_BYTES


def _prefix_names(path: bytes) -> list[bytes]:
    """A name for every prefix of a path, from the empty one on."""
    name, names = hashlib.md5(), [b""]
    for at in range(0, len(path), TURN_BYTES):
        name.update(path[at : at + TURN_BYTES])
        names.append(name.digest())
    return names


class _Forest:
    """The branching nodes over a range of sorted, distinct paths.

    Node ``i`` below ``len(paths)`` is the end of path ``i``; others are made by merges.
    ``below`` sums what the subtrees under a node save; subtrees on the first or last path
    are left out of it, and of ``leaves`` and ``children``, until all ranges are merged.
    """

    def __init__(self, paths: list[bytes], first: list[int], n: list[int]):
        count = len(paths)
        self.depth, self.first, self.n = [len(p) // TURN_BYTES for p in paths], list(first), list(n)
        self.left, self.right, self.parent = list(range(count)), list(range(count)), [-1] * count
        self.children, self.leaves, self.below = [0] * count, [0] * count, [0] * count
        self.last = count - 1
        sizes = [np.frombuffer(p, ">i8").reshape(-1, TURN_BYTES // 8)[:, -1] for p in paths]
        self.begin = np.cumsum([0] + self.depth[:-1]) + np.arange(count)
        self.bytes = np.cumsum(np.concatenate([x for s in sizes for x in ([0], s)])).tolist()
        edges = [shared_turns(a, b) for a, b in zip(paths, paths[1:])]
        leader, top = list(range(count)), list(range(count))

        def find(i: int) -> int:
            while leader[i] != i:
                leader[i] = i = leader[leader[i]]
            return i

        for i in sorted(range(len(edges)), key=lambda i: -edges[i]):
            one, two = find(i), find(i + 1)
            node = top[one]
            if self.depth[node] > edges[i]:
                node = self._node_above(node, edges[i])
            self._attach(top[two], node)
            leader[two], top[one] = one, node
        root = top[find(0)]
        if self.depth[root]:
            self._node_above(root, 0)

    def saved(self, node: int, depth: int) -> int:
        """Bytes saved from ``depth`` (on the way down to ``node``) on, without what is still open."""
        start = int(self.begin[self.left[node]])
        return self.below[node] + (self.n[node] - 1) * (self.bytes[start + self.depth[node]] - self.bytes[start + depth - 1])

    def is_open(self, node: int) -> bool:
        return self.left[node] == 0 or self.right[node] == self.last

    def _node_above(self, child: int, depth: int) -> int:
        node = len(self.depth)
        for column, value in ((self.depth, depth), (self.first, self.first[child]), (self.n, 0), (self.left, self.left[child]),
                              (self.right, self.right[child]), (self.parent, -1), (self.children, 0), (self.leaves, 0),
                              (self.below, 0)):
            column.append(value)
        self._attach(child, node)
        return node

    def _attach(self, child: int, node: int) -> None:
        self.parent[child] = node
        self.n[node] += self.n[child]
        self.first[node] = min(self.first[node], self.first[child])
        self.right[node] = max(self.right[node], self.right[child])
        if not self.is_open(child):
            self.children[node] += 1
            self.leaves[node] += self.leaves[child] or 1
            self.below[node] += self.saved(child, self.depth[node] + 1)


def _forest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Every node with members in this range of sorted paths; ``node`` names those that other ranges can share."""
    members = pa.Table.from_batches(batches, _MEMBERS)
    paths, first, n, ends = (column.to_pylist() for column in members.columns)
    if not paths:
        return
    forest = _Forest(paths, first, n)
    names = {0: _prefix_names(paths[0]), forest.last: _prefix_names(paths[-1])}
    for x in range(len(forest.depth)):
        above, bottom = forest.parent[x], forest.depth[x]
        begin = forest.depth[above] + 1 if above >= 0 else 0
        end = ends[x] if x < len(paths) else None
        here = forest.first[x]
        if forest.is_open(x):
            name, start = names[0 if forest.left[x] == 0 else forest.last], int(forest.begin[forest.left[x]])
            for depth in range(begin, bottom + 1):
                at = depth == bottom
                size = forest.bytes[start + depth] - forest.bytes[start + depth - 1] if depth else 0
                yield (here, depth, None, forest.n[x], forest.children[x] * at, forest.leaves[x] * at, forest.below[x] * at,
                       end if at else None, size, name[depth], name[depth - 1] if depth else None)
            continue
        parent, outer = forest.first[above], None
        if forest.is_open(above):
            parent, outer = None, names[0 if forest.left[above] == 0 else forest.last][begin - 1]
        for depth in range(begin, bottom + 1):
            at = depth == bottom
            yield (here, depth, parent, forest.n[x], forest.children[x] if at else 1, forest.leaves[x] or 1,
                   forest.saved(x, depth), end if at and end else NO_ENDS, None, None, outer)
            parent, outer = here, None


def _merged_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Nodes shared by several ranges, completed from the deepest to the root."""
    nodes = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: -r["depth"])
    named = {r["node"]: r for r in nodes}
    for r in nodes:
        r["n_leaves"] = r["n_leaves"] or 1
        r["saved_tokens"] += (r["n_convs"] - 1) * r["turn_bytes"]
        if r["parent"] is not None:
            above = named[r["parent"]]
            r["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += r["n_leaves"]
            above["saved_tokens"] += r["saved_tokens"]
    for r in nodes:
        yield tuple(r[f.name] for f in _FOREST_SCHEMA)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a distinct sequence of first turns, and its members are the conversations
    that begin with it. Columns: ``conv_id``, the smallest member; ``depth`` in turns;
    ``parent_conv_id``, the parent's ``conv_id``, null for the root; ``n_convs``, the number of
    members; ``n_children``; ``n_leaves``, the childless nodes in the subtree;
    ``saved_tokens``, the UTF-8 bytes of text that the subtree's nodes would save if every
    shared turn were kept once; ``ends_sha256``, a hash of the ids, in ascending order with
    commas, of members that end here.

    Turns are ordered by ``turn``, null first; ties have a fixed order of their own, and
    repeated rows are turns like any other. A null role or text is an empty one. Rows without
    ``conv_id`` are left out. ``conversations`` (``conv_id``) adds conversations that have
    no turns, which end at the root. Without any conversation there is no node. Other
    columns are ignored. A path takes 24 bytes for each turn and has to fit into a row.
    """
    ordered = distinct_paths(conversation_paths(turns, conversations)).repartitionByRange("path").sortWithinPartitions("path")
    forest = written_once(ordered.mapInArrow(lambda batches: record_batches(_forest_rows(batches), _FOREST_SCHEMA), _FOREST))
    partial = forest.filter("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        *[F.max(c).alias(c) for c in ("depth", "parent_conv_id", "ends_sha256", "turn_bytes", "parent")])
    merged = written_once(partial.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
                          .select(*_FOREST_SCHEMA.names).coalesce(1)
                          .mapInArrow(lambda batches: record_batches(_merged_nodes(batches), _FOREST_SCHEMA), _FOREST))
    columns = [*NODE_COLUMNS, "ends_sha256"]
    inner = forest.filter("node is null")
    outer = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    few = merged.count() <= BROADCAST_ROWS
    attached = inner.filter("parent is not null").join(F.broadcast(outer) if few else outer, "parent").withColumn(
        "parent_conv_id", F.col("above"))
    return merged.select(*columns).union(inner.filter("parent is null").select(*columns)).union(attached.select(*columns))
