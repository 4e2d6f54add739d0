"""Order MinHash signatures: equality, a plain version, and what edits do to likeness."""

import random

import numpy as np
from pyspark.sql import functions as F

from stationlake.llm import edit_fingerprints as ef
from stationlake.llm.edit_fingerprints import fingerprint, likeness, sketches

WORDS = ["river", "stone", "über", "light", "日本", "over", "under", "seven", "cold", "rain"]


def made_up_text(rng, words):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(words))


def plain_sketch(text):
    """The definition, run by run."""
    hashes, _ = ef.run_hashes([text])
    seen, groups = {}, {}
    for place, run in enumerate(hashes.tolist()):
        earlier = seen[run] = seen.get(run, -1) + 1
        if earlier:
            run = int(ef.mixed(np.array([run << 32 | earlier], np.uint64))[0]) >> 32
        groups.setdefault(run >> 26, []).append((run, place))
    out = [0] * ef.SKETCHES
    for group, runs in groups.items():
        chosen = [run + 1 for run, _ in sorted(sorted(runs)[:ef.SELECTED], key=lambda r: r[1])]
        value = np.zeros(1, np.uint64)
        for run in chosen + [0] * (ef.SELECTED - len(chosen)):
            value = ef.mixed(value * np.uint64(31) + np.uint64(run))
        out[group] = max(int(value[0]) >> 48, 1)
    return out


def test_signatures_equal_the_definition_and_ignore_neighbours():
    rng = random.Random(2)
    texts = ["", "a", "abc", "\0\0", "ab" * 900, "word " * 2000, *(made_up_text(rng, rng.randint(1, 900)) for _ in range(25))]
    together = sketches(texts)
    for text, row in zip(texts, together):
        assert row.tolist() == plain_sketch(text)
        assert (sketches([text])[0] == row).all()


def test_likeness_falls_with_edits_and_sees_order(spark):
    rng = random.Random(4)
    text = made_up_text(rng, 600)
    half = len(text) // 2
    edits = {"same": text, "one word": text.replace("river", "lake", 1), "tail": text[:-half // 2] + made_up_text(rng, 150),
             "swapped": text[half:] + text[:half], "other": made_up_text(rng, 600)}
    rows = spark.createDataFrame([(k, text, v) for k, v in edits.items()], "name string, a string, b string")
    got = dict(rows.select("name", likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect())
    assert got["same"] == 1
    assert got["same"] > got["one word"] > got["tail"] > got["other"]
    assert got["swapped"] < 0.75


def test_null_counts_as_empty(spark):
    rows = spark.createDataFrame([(None, ""), ("", "abc"), (None, None)], "a string, b string")
    a, b = fingerprint(F.col("a")), fingerprint(F.col("b"))
    assert [r[0] for r in rows.select(likeness(a, b)).collect()] == [1.0, 0.0, 1.0]
    assert rows.select(likeness(a, F.lit(None).cast("string"))).first()[0] is None
