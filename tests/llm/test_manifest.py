"""Merkle proofs against a plain tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stationlake.llm.manifest import append_log, folded_root, log_position, merkle_proofs, row_digest

SCHEMA = "doc_id bigint, lang string, text string, tree string, proof string"


def node(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """The root, and each leaf's siblings as (before, after) from the bottom up."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, at):
            other = level[i ^ 1] if i ^ 1 < len(level) else None
            path.append((other, None) if i % 2 else (None, other))
        at = [i // 2 for i in at]
        level = [node(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


def plain_proofs(rows):
    """``{digest: (subroot, root, proof)}`` of rows (id, group, digest)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row[2])
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree(groups[g]) for g in order]
    root, tops = plain_tree([t[0] for t in trees])
    return {digest: (subroot, root, path + top)
            for g, (subroot, paths), top in zip(order, trees, tops) for digest, path in zip(groups[g], paths)}


@pytest.mark.parametrize("size", [1, 2, 3, 7, 8, 37])
def test_log_holds_every_node_at_its_position(size):
    leaves, height = [node(str(i)) for i in range(size)], (size - 1).bit_length()
    log, level = append_log(leaves, height), leaves
    for k in range(height + 1):
        assert [log[log_position(k, i, size)] for i in range(len(level))] == level
        level = [node(*level[i:i + 2]) for i in range(0, len(level), 2)]
    assert log[-1] == plain_tree(leaves)[0]


@pytest.mark.parametrize("height", [2, 10])
def test_proofs_equal_a_plain_tree(spark, height):
    # With runs of four nodes the groups below need several tiers.
    langs = ["en"] * 75 + ["de"] * 17 + [None, "é", "z", None, "", "de", "de"]
    rows = [(i * 3 % 101, lang, "x" * (i % 5), "a", "b") for i, lang in enumerate(langs)]
    rows += [(None, "en", None, None, None), (4, "en", "twice", "a", "b"), (4, "en", "twice", "a", "b")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaf = row_digest(docs["doc_id"], docs["lang"], docs["text"])
    got = merkle_proofs(docs, docs["doc_id"], docs["lang"], leaf, height=height).withColumn(
        "folded", folded_root(F.col("digest"), F.col("proof"))).collect()
    want = plain_proofs([(r[0], r[1], node(*map(field, r[:3]))) for r in rows])
    assert len(got) == len(rows)
    twice = node(*map(field, rows[-1][:3]))
    for r in got:
        assert r.folded == r.root
        if r.digest != twice:
            assert (r.subroot, r.root, [tuple(s) for s in r.proof]) == want[r.digest]


def test_changed_row_misses_the_root_and_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([(i, "en", "text", "", "") for i in range(9)], SCHEMA)
    leaf = row_digest(docs["doc_id"], docs["text"])
    received = F.when(docs["doc_id"] == 5, row_digest(docs["doc_id"], F.lit("changed"))).otherwise(leaf)
    proofs = merkle_proofs(docs, docs["doc_id"], docs["lang"], leaf, received)
    wrong = proofs.where(folded_root(F.col("received"), F.col("proof")) != F.col("root"))
    assert [r.id for r in wrong.collect()] == [5]
    none = docs.where("false")
    assert merkle_proofs(none, none["doc_id"], none["lang"], leaf).collect() == []
