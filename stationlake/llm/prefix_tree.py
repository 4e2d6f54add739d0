"""The tree of openings that conversations share, and what storing each opening once would save.

A node stands for a sequence of turns; its members are the conversations that
start with it. Conversations are dealt to tasks by ranges of their turns, so
the members of a node lie in one shard or in neighbouring ones. Each shard
numbers its distinct turns and inserts its conversations into a ternary search
tree, medians first, which keeps the choice among many next turns balanced. A
single pass over the nodes, children before parents, then sums up the subtrees.
Only nodes on the edge between two shards are merged afterwards.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import stored
from stationlake.operators.joins import checked_broadcast

# Turns, and conversations, that a shard holds on average.
SHARD_TURNS = 200_000
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends string, edge binary, parent_edge binary, shard int")
NODE_SCHEMA = pa.schema([
    *((name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", *SUMS)),
    ("ends", pa.string()), ("edge", pa.binary()), ("parent_edge", pa.binary()), ("shard", pa.int32())])


class TernarySearchTree:
    """Sequences of integers. Node 0 is the empty sequence; ``parents`` come before their children."""

    def __init__(self) -> None:
        self.codes, self.parents = [-1], [-1]
        # The first child of each node, and its siblings with smaller and greater codes.
        self.equal, self.low, self.high = [0], [0], [0]

    def step(self, node: int, code: int) -> tuple[int, list[int], int]:
        """The child of ``node`` with ``code``, or 0, and the link that leads or would lead to it."""
        links, at = self.equal, node
        while child := links[at]:
            if code == self.codes[child]:
                break
            links, at = (self.low if code < self.codes[child] else self.high), child
        return child, links, at

    def insert(self, sequence: Sequence[int]) -> int:
        """The node of a sequence, added with its missing ancestors."""
        node = 0
        for code in sequence:
            child, links, at = self.step(node, code)
            if not child:
                child = links[at] = len(self.codes)
                self.codes.append(code)
                self.parents.append(node)
                for own in (self.equal, self.low, self.high):
                    own.append(0)
            node = child
        return node

    def path(self, sequence: Sequence[int]) -> list[int]:
        """The nodes of the longest opening of ``sequence`` that the tree holds, from the root."""
        nodes = [0]
        for code in sequence:
            child = self.step(nodes[-1], code)[0]
            if not child:
                break
            nodes.append(child)
        return nodes


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of each range before its halves."""
    ranges = deque([(0, n)])
    while ranges:
        start, end = ranges.popleft()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


def id_list(ids: Sequence[int]) -> str:
    return ",".join(map(str, ids))


def shard_nodes(members: pa.Table, edges: pa.Table) -> pa.Table:
    """All nodes with members in a shard.

    ``edges`` holds the last conversation before the shard and the first one
    after it. Openings shared with them reach into other shards: such a node
    gets an ``edge`` key, and counts as new where it first occurs and as a leaf
    where it last occurs, so that its sums over all shards are right.
    """
    members = members.combine_chunks().sort_by("conv_id")
    turns = members.column("turns").combine_chunks()
    ends = np.cumsum(pc.list_value_length(turns).to_numpy(zero_copy_only=False))
    distinct = turns.flatten().dictionary_encode()
    codes = distinct.indices.to_pylist()
    lengths = np.zeros(len(distinct.dictionary), np.int64)
    lengths[distinct.indices.to_numpy(zero_copy_only=False)] = (
        members.column("chars").combine_chunks().flatten().to_numpy(zero_copy_only=False))
    lengths = lengths.tolist()

    groups: dict[tuple[int, ...], list[int]] = {}
    start = 0
    for conv_id, end in zip(members.column("conv_id").to_pylist(), ends.tolist()):
        groups.setdefault(tuple(codes[start:end]), []).append(conv_id)
        start = end
    tree, ordered, ending = TernarySearchTree(), sorted(groups), {}
    for i in medians_first(len(ordered)):
        ending[tree.insert(ordered[i])] = groups[ordered[i]]

    keys: dict[int, bytes] = {}
    reached = []
    for name in ("before", "after"):
        neighbour = edges.column(name)[0]
        nodes = []
        if neighbour.is_valid:
            found = pc.index_in(neighbour.values, value_set=distinct.dictionary).to_pylist()
            nodes = tree.path([-2 if code is None else code for code in found])
        key = b""
        for node in nodes:
            turn = distinct.dictionary[tree.codes[node]].as_py() if node else b""
            key = keys[node] = sha256(key + turn).digest()
        reached.append(set(nodes))
    seen_before, goes_on = reached

    size = len(tree.codes)
    n, children, leaves, saved, depth = ([0] * size for _ in range(5))
    first: list[int | None] = [None] * size
    childless = [True] * size
    for node in range(size - 1, -1, -1):
        own, parent = ending.get(node), tree.parents[node]
        if own:
            n[node] += len(own)
            first[node] = own[0] if first[node] is None else min(first[node], own[0])
        new = node not in seen_before
        leaves[node] += childless[node] and node not in goes_on
        if node:
            saved[node] += (n[node] - new) * lengths[tree.codes[node]]
            childless[parent] = False
            n[parent] += n[node]
            first[parent] = first[node] if first[parent] is None else min(first[parent], first[node])
            children[parent] += new
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    for node in range(1, size):
        depth[node] = depth[tree.parents[node]] + 1

    parents = tree.parents
    lists = [id_list(ending.get(node, ())) for node in range(size)]
    return pa.table([
        first, depth, [first[p] if p >= 0 and p not in keys else None for p in parents], n, children, leaves, saved,
        [ids if node in keys else sha256(ids.encode()).hexdigest() for node, ids in enumerate(lists)],
        [keys.get(node) for node in range(size)], [keys.get(p) for p in parents],
        [members.column("shard")[0].as_py()] * size], schema=NODE_SCHEMA)


def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each edge node, which arrive together and in the order of their shards."""
    node, digest, filled = None, sha256(), False

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends": digest.hexdigest()}], schema=NODE_SCHEMA)

    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["edge"] != node["edge"]:
                if node:
                    yield finished()
                node, digest, filled = part, sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in SUMS:
                    node[name] += part[name]
            if part["ends"]:
                digest.update((("," if filled else "") + part["ends"]).encode())
                filled = True
    if node:
        yield finished()


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, NULL first, and ties in a fixed order; a
    repeated row is a turn of its own. A NULL role or text is empty, and rows
    without ``conv_id`` are left out. ``conversations`` may list ids that have no
    turns: they belong to the root alone. Without any conversation there are no
    nodes. Other columns are ignored. A conversation's turn ids, 16 bytes each,
    are held in memory together.

    Returns ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``;
    ``n_convs``, the members; ``n_children``; ``n_leaves`` below or at the node;
    ``saved_tokens``, the characters that members repeat in the subtree; and
    ``ends_sha256``, the hash of the ids of the conversations that end there,
    ascending and joined by commas.
    """
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    turn_id = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select(turns["conv_id"].cast("bigint").alias("conv_id"), F.struct(
        turns["turn"].alias("turn"), F.substring(turn_id, 1, 16).alias("id"), F.length(text).alias("chars")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    sequences = stored(
        rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
        .select("conv_id", F.col("t.id").alias("turns"), F.col("t.chars").alias("chars")), "sequences")
    held = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = stored(sequences.repartitionByRange(held // SHARD_TURNS + 1, "turns", "conv_id")
                    .withColumn("shard", F.spark_partition_id()), "shards")
    # One row per shard.
    order = Window.orderBy("shard")
    edges = shards.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last")).select(
        "shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    nodes = stored(shards.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(shard_nodes, NODES), "nodes")
    merged = stored(nodes.where("edge is not null").repartition("edge").sortWithinPartitions("edge", "shard")
                    .mapInArrow(merge_edges, NODES), "edges")
    parents = checked_broadcast(merged.select(F.col("edge").alias("parent_edge"), F.col("conv_id").alias("_parent")))
    return nodes.where("edge is null").unionByName(merged).join(parents, "parent_edge", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"),
        *SUMS, F.col("ends").alias("ends_sha256"))
