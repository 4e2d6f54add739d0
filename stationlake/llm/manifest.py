"""A Merkle tree over the rows of a data set, which proves any row with a few hashes.

Each row has a digest. Two neighbouring digests hash to their parent, a last
one without a neighbour hashes alone, and so on up to the root of its group;
the groups' roots form one more such tree. Whoever knows the root can check a
row against it from the row's own digest and its siblings.

The tree is an append log. A builder takes an aligned run of nodes and writes
each parent as soon as its children are there, which is postorder. Where a
node lies then follows from the sizes of the subtrees before it, so no
pointers are kept. The builders' top nodes are the next tier's leaves, and no
task ever holds more than one run.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.ranking import numbered
from stationlake.llm.storage import stored

# Levels that one builder adds: it takes 1,024 nodes.
HEIGHT = 10
DIGEST_BYTES = 32
ADDED = ["subroot", "root", "proof"]
STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and its text; NULL as ``-``."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def node_digest(*children: str) -> str:
    return sha256("".join(children).encode()).hexdigest()


def append_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a subtree of ``height`` levels above its leaves, in the order they are completed."""
    log, waiting = [], [""] * height
    for i, node in enumerate(leaves):
        log.append(node)
        for level in range(height):
            if i >> level & 1:
                node = node_digest(waiting[level], node)
            elif i == len(leaves) - 1:
                node = node_digest(node)
            else:
                waiting[level] = node
                break
            log.append(node)
    return log


def log_position(level: int, index: int, leaves: int) -> int:
    """Where ``append_log`` put the node at ``index`` of ``level``.

    A node is complete with its last leaf. The leaves before that one have
    completed twice their number of nodes, less one for each subtree that still
    waits for its sibling.
    """
    last = min((index + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def siblings(log: bytes, leaf: int, leaves: int, height: int) -> list[dict[str, str | None]]:
    """The node that each level adds before or after the path from ``leaf``, read from the log."""
    steps = []
    for level in range(height):
        other = (leaf >> level) ^ 1
        node = None
        if other << level < leaves:
            at = log_position(level, other, leaves) * DIGEST_BYTES
            node = log[at:at + DIGEST_BYTES].hex()
        left = other < leaf >> level
        steps.append({"before": node if left else None, "after": None if left else node})
    return steps


def levels_above(size: int, height: int) -> int:
    """Levels that a builder adds for a tier of ``size`` nodes, at most ``height``."""
    return min((size - 1).bit_length(), height)


def write_log(nodes: DataFrame, height: int) -> DataFrame:
    """One row per run of ``nodes`` (tree, index, size, digest): its top node, a node of the next tier, and its log."""

    def build(run: pa.Table) -> pa.Table:
        run = run.sort_by("index")
        tree, index, size = (run.column(name)[0].as_py() for name in ("tree", "index", "size"))
        log = append_log(run.column("digest").to_pylist(), levels_above(size, height))
        return pa.table({
            "tree": pa.array([tree], pa.string()), "index": [index >> height], "size": [-(-size >> height)],
            "digest": [log[-1]], "log": pa.array([bytes.fromhex("".join(log))], pa.binary())})

    runs = nodes.select("tree", "index", "size", "digest").groupBy("tree", F.shiftright("index", height))
    return stored(runs.applyInArrow(build, "tree string, index bigint, size bigint, digest string, log binary"),
                  "merkle-log")


def write_logs(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The logs of all tiers above ``leaves``; the last one has one row per tree."""
    logs = [write_log(leaves, height)]
    size = leaves.agg(F.max("size")).first()[0] or 0
    while (size := -(-size >> height)) > 1:
        logs.append(write_log(logs[-1], height))
    return logs


def add_proofs(nodes: DataFrame, runs: DataFrame, height: int) -> DataFrame:
    """``nodes`` with the roots above them and their proof: siblings within the run, then those of its top node."""
    given = [f for f in nodes.schema if f.name not in ADDED]

    def read(members: pa.Table, run: pa.Table) -> pa.Table:
        log, above = run.column("log")[0].as_py(), run.column("proof")[0].as_py()
        levels = levels_above(members.column("size")[0].as_py(), height)
        proofs = [siblings(log, i % (1 << height), members.num_rows, levels) + above
                  for i in members.column("index").to_pylist()]
        roots = [pa.array([run.column(name)[0].as_py()] * len(proofs), pa.string()) for name in ("subroot", "root")]
        columns = [members.column(f.name) for f in given]
        return pa.table([*columns, *roots, pa.array(proofs, STEPS)], names=[f.name for f in given] + ADDED)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in given)
    members = nodes.groupBy("tree", F.shiftright("index", height).alias("run"))
    return members.cogroup(runs.groupBy("tree", "index")).applyInArrow(
        read, f"{schema}, subroot string, root string, proof array<struct<before: string, after: string>>")


def prove(leaves: DataFrame, logs: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """The leaves with their proofs, read from the logs downwards; ``tops`` is the last log with those of its nodes."""
    for nodes in [*logs[-2::-1], leaves]:
        tops = add_proofs(nodes, tops, height)
    return tops


def merkle_proofs(rows: DataFrame, id: Column, group: Column, digest: Column,
                  received: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """Build the tree over ``rows`` and return each row's ``id, digest, received, subroot, root, proof``.

    Rows form one tree per value of ``group``, in ascending order of ``id``; the
    groups' roots form the last tree, ordered by the UTF-8 bytes of the value.
    NULL comes first in both and is a group of its own. Rows with the same id
    are ordered by digest. ``received`` may hold the digest of the row as it was
    delivered, to be checked with ``folded_root``. ``proof`` lists the siblings
    from the row up to the root; a step without either is a node that was hashed
    alone. A builder takes runs of two to the power of ``height`` nodes. An empty
    table has no rows and no root.
    """
    leaves = numbered(rows.select(
        id.alias("id"), group.cast("string").alias("tree"), digest.alias("digest"),
        (digest if received is None else received).alias("received")), "tree", "id", "digest")
    leaves = stored(leaves, "merkle-leaves")
    logs = write_logs(leaves, height)
    subroots = numbered(logs[-1].select(
        F.lit("").alias("tree"), F.col("tree").alias("member"), "digest"), "tree", "member")
    upper = write_logs(subroots, height)
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    root = upper[-1].select("*", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                            no_steps.alias("proof"))
    above = prove(subroots, upper, root, height).select("member", F.col("digest").alias("subroot"), "root", "proof")
    tops = logs[-1].join(above, F.col("tree").eqNullSafe(F.col("member"))).drop("member")
    return prove(leaves, logs, tops, height).select("id", "digest", "received", "subroot", "root", "proof")


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its siblings lead to."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(
        F.concat(F.coalesce(step["before"], F.lit("")), node, F.coalesce(step["after"], F.lit(""))), 256))
