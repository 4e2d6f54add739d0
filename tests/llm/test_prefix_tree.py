"""The prefix tree of conversations against a plain one."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from stationlake.llm import prefix_tree as module
from stationlake.llm.prefix_tree import TernarySearchTree, medians_first, prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, shard string, edge string"


def plain_tree(conversations):
    """Sorted result rows for ``{conv_id: [(role, text), ...]}``."""
    members, children, leaves, saved = (defaultdict(f) for f in (list, int, int, int))
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    for opening in members:
        if opening:
            children[opening[:-1]] += 1
    for opening, own in members.items():
        for d in range(len(opening) + 1):
            leaves[opening[:d]] += not children[opening]
            saved[opening[:d]] += (len(own) - 1) * len(opening[-1][1]) if opening else 0
    return sorted(((own[0], len(o), members[o[:-1]][0] if o else None, len(own), children[o], leaves[o], saved[o],
                    sha256(",".join(str(c) for c in own if len(conversations[c]) == len(o)).encode()).hexdigest())
                   for o, own in members.items()), key=repr)


def made_up_conversations(seed=3):
    """Made-up chat turns over few words; most conversations start alike, and one is long."""
    rng = random.Random(seed)
    out = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "hi", "é ü", "a b c"]))
               for _ in range(rng.randint(0, 5))] for c in range(150)}
    out |= {c: [("user", "hi")] * (c % 3) for c in range(150, 260)}
    out[-7] = [("user", "hi")] * 300
    return out


@pytest.mark.parametrize("shard_turns", [40, 200_000])
def test_tree_equals_a_plain_one(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(module, "SHARD_TURNS", shard_turns)
    conversations = made_up_conversations()
    rows = [(c, t, role, text or None, "x", "y") for c, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows.append((None, 0, "user", "without id", "x", "y"))
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = prefix_tree(turns, ids)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_tree(conversations)


def test_order_of_turns_and_empty_table(spark):
    # Made-up turns: NULL comes first, a repeated row counts twice.
    rows = [(1, 2, "a", "z", "", ""), (1, None, "a", "y", "", ""), (1, 2, "a", "z", "", ""), (2, 0, None, None, "", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = prefix_tree(turns)
    want = plain_tree({1: [("a", "y"), ("a", "z"), ("a", "z")], 2: [("", "")]})
    assert sorted((tuple(r) for r in got.collect()), key=repr) == want
    assert prefix_tree(turns.where("false")).collect() == []


def test_medians_first_keeps_siblings_balanced():
    assert sorted(medians_first(1000)) == list(range(1000))
    tree = TernarySearchTree()
    for code in medians_first(1000):
        tree.insert([code])
    steps, nodes = 0, [tree.equal[0]]
    while nodes:
        steps += 1
        nodes = [n for at in nodes for n in (tree.low[at], tree.high[at]) if n]
    assert steps == 10
