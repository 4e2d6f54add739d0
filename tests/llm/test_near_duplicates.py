"""Near-duplicate components against a comparison of all pairs."""

import random
import re
import uuid

import corpus_pipeline
from stationlake.llm import near_duplicates as module
from stationlake.llm import storage
from stationlake.llm.components import connected_components
from stationlake.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id bigint, text string, component_id string, row string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def plain_components(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared):
                group = [group[j] if g == group[i] else g for g in group]
    names = {}
    for (key, _), g in zip(rows, group):
        if key is not None:
            names[g] = min(names.get(g, key), key)
    return sorted((key or -1, len(s), names.get(g, -1)) for (key, _), s, g in zip(rows, sets, group))


def test_components_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "One", "one two three", "a b c d e", "É b c d e", "é b c d e"]
    for _ in range(12):
        base = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.randint(30, 200))]
        for _ in range(rng.randint(1, 9)):
            copy = [w if rng.random() > rng.choice([0, 0.02, 0.04, 0.06]) else "new" for w in base]
            texts.append(rng.choice([" ", "\n", "  "]).join(copy).upper())
    rows = [(1000 - i, t) for i, t in enumerate(texts)] + [(None, texts[-1]), (None, "alone here"), (7, texts[20])]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    got = sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in near_duplicates(docs).collect())
    assert got == plain_components(rows)


def test_only_texts_of_pairs_are_shuffled(spark, monkeypatch, tmp_path):
    columns = {}

    def stored(df, name):
        columns[name] = df.columns
        return store(df, name)

    store = storage.stored
    monkeypatch.setattr(module, "stored", stored)
    monkeypatch.setattr(storage, "new_work_dir", lambda spark, name: str(tmp_path / f"{name}-{uuid.uuid4().hex}"))
    rows = [(i, " ".join(f"w{i // 2 * 50 + k}" for k in range(40 + i % 2))) for i in range(8)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"))
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found.collect())
    assert [name for name, names in columns.items() if "text" in names] == ["signatures"]
    # Intermediate tables are gone, the result's is there.
    assert [p.name.split("-")[0] for p in tmp_path.iterdir()] == ["components"]


def test_variants_just_too_different_are_not_paired(spark, monkeypatch):
    pairs = []

    def stored(df, name):
        out = storage.stored(df, name)
        if name == "pairs":
            pairs.append(out.count())
        return out

    monkeypatch.setattr(module, "stored", stored)
    base = [f"w{k}" for k in range(150)]
    # Half of the variants are linked to the text, the others have about 73% in common with it.
    rows = [(1, " ".join(base))]
    for i in range(2, 121):
        length = 1 if i % 2 else 19
        rows.append((i, " ".join(base[:i] + [f"new{i}x{k}" for k in range(length)] + base[i + length:])))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == plain_components(rows)
    assert len(pairs) == 2 and pairs[1] < len(rows)


def test_copies_are_dropped_without_shuffling_texts(spark):
    text = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(1, text), (2, text), (3, "another text")], "doc_id int, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Larger tables exceed the threshold; here nothing is below it.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.one_of_each_group(spark, docs, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert any("BroadcastHashJoin" in line and "LeftAnti" in line for line in plan.splitlines())


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(5, k) for k in range(100, 140)] + [(3, 3), (140, 100), (100, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 20 for i in range(20, 61)}, **{k: 5 for k in [5, *range(100, 141)]}}
