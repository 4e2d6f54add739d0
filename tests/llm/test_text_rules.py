"""Repetition rules, benchmark search and the quality model against plain implementations."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.llm.contamination import benchmark_finder, is_contaminated
from stationlake.llm.quality import FEATURES, fit_quality_model, learn, quality_score
from stationlake.llm.repetition import passes, repeat_lengths, repetition

SCHEMA = "doc_id bigint, text string, n_words string, items string"


def made_up_texts(seed=5):
    """Random texts over few words, so that passages repeat, and odd ones."""
    rng = random.Random(seed)
    texts = [None, "", " \n\t ", "one", "a a a a a", "x\ny\nx\n\n\nx ", "tab\there\x0bthere\x0cend", "é ü é ü é ü # |",
             "word " * 3000, "nb sp nb sp"]
    for _ in range(60):
        words = [rng.choice("abcdefg") for _ in range(rng.randint(1, 80))]
        if rng.random() < 0.5:
            words += words[3:30]
        texts.append(" ".join(w + rng.choice(["", "", "\n", "  "]) for w in words))
    return texts + texts[-2:]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n = len(words)
    longest = [0] * n
    if len(set(words)) > 1 or n < 10:
        for i in range(n):
            for j in range(i + 1, n):
                k = 0
                while j + k < n and words[i + k] == words[j + k]:
                    k += 1
                longest[i], longest[j] = max(longest[i], k), max(longest[j], k)
    else:
        longest = [max(n - 1 - i, n - i if i else 0) for i in range(n)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(n - 2))
    triple = {i + k for i in range(n - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    cover = {i + k for i in range(n) if longest[i] >= 8 for k in range(longest[i])}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(triple), len(cover), max(longest, default=0))


def test_repetition_equals_brute_force(spark):
    texts = made_up_texts()
    rows = table(spark, texts).select("doc_id", repetition(F.col("text")).alias("m")).collect()
    assert {r.doc_id: tuple(r.m) for r in rows} == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_long_repeats_are_measured_to_their_end():
    # Two texts of few distinct words, with repeats far beyond what single rounds of sorting compare.
    rng = random.Random(8)
    part = [rng.choice("ab") for _ in range(150)]
    texts = [["x", *part, "y", *part, "x"], part[:100] + part[:90]]
    codes = np.array([ord(w) for text in texts for w in text])
    starts = np.cumsum([0, *map(len, texts)])

    def longest(text, i):
        return max((next(k for k in range(len(text) + 1) if max(i, j) + k >= len(text) or text[i + k] != text[j + k])
                    for j in range(len(text)) if j != i), default=0)

    expected = [longest(text, i) for text in texts for i in range(len(text))]
    assert repeat_lengths(codes, starts).tolist() == expected and max(expected) >= 150


def test_memory_of_repetitive_texts_is_bounded():
    words = np.zeros(400_000, np.int32)
    tracemalloc.start()
    assert repeat_lengths(words, np.array([0, len(words)])).max() == len(words) - 1
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 140 * len(words)


def test_long_repeats_fail(spark):
    fresh = " ".join(f"w{i}" for i in range(400))
    texts = [fresh, fresh + " " + fresh[:600], "menu home about " * 40]
    rows = table(spark, texts).select("doc_id", passes(repetition(F.col("text"))).alias("ok")).collect()
    assert {r.doc_id: r.ok for r in rows} == {0: True, 1: False, 2: False}


def plain_contamination(text, items):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = re.findall(pattern, lower(text))
    hit, found = set(), set()
    for key, item in items:
        own = re.findall(pattern, lower(item))
        width = min(13, len(own))
        windows = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} if own else ()
        for i in range(len(words) - width + 1 if own else 0):
            if tuple(words[i:i + width]) in windows:
                hit |= set(range(i, i + width))
                found.add(key)
    return len(words), len(hit), found


def test_benchmark_search_equals_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["Alpha", "beta", "γάμμα", "delta7", "É", "eta", "theta", "iota"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", ".", " -"]) for _ in range(n))
    items = [(i, text(rng.randint(14, 30))) for i in range(12)] + [
        (20, "short Answer"), (21, ""), (22, None), (23, "..."), (3, text(15)), (None, "no id here")]
    texts = [None, "", "?!", "The SHORT; answer", "shortanswer", "no-id-here", items[0][1], text(300)]
    texts += [f"{text(20)} {rng.choice(items[:12])[1].upper()} {text(rng.randint(0, 500))}" for _ in range(30)]
    find = benchmark_finder(spark.createDataFrame(items, "item_id int, text string"))
    rows = table(spark, texts).select("doc_id", "text", find(F.col("text")).alias("f")).collect()
    for r in rows:
        n, hit, found = plain_contamination(r.text, items)
        assert (r.f.n_words, r.f.n_hit, set(r.f["items"])) == (n, hit, found)
        marked = [r.text[s.start:s.end] for s in r.f.spans]
        assert sum(plain_contamination(m, [])[0] for m in marked) == hit


def test_contamination_needs_a_twentieth_of_the_words(spark):
    item = " ".join(f"q{i}" for i in range(13))
    texts = [item + " w" * 247, item + " w" * 248, "w"]
    find = benchmark_finder(spark.createDataFrame([(1, item)], "item_id int, text string"))
    rows = table(spark, texts).select("doc_id", is_contaminated(find(F.col("text"))).alias("bad")).collect()
    assert {r.doc_id: r.bad for r in rows} == {0: True, 1: False, 2: False}


def test_quality_model_holds_out_accuracy(spark):
    rng = random.Random(8)
    good = [" ".join(rng.choices(["river", "the", "walks", "Many", "of", "lamp."], k=rng.randint(20, 90))) for _ in range(300)]
    bad = [" | ".join(rng.choices(["HOME", "BUY", "menu###"], k=rng.randint(20, 90))) for _ in range(100)]
    texts = [None, "", *good, *bad]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(2 <= i < 302)) for i in range(2, len(texts)) if i % 3] + [(None, 1), (5, None)],
                                   "doc_id int, quality int")
    model = fit_quality_model(docs, labels)
    rows = docs.select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in rows)
    held = [r for r in rows if r.doc_id >= 2 and r.doc_id % 3 == 0]
    assert sum((r.s >= 0.3) == (r.doc_id < 302) for r in held) >= 0.97 * len(held)


def test_pairs_learn_what_single_features_cannot():
    values = np.random.default_rng(1).random((4000, len(FEATURES)))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = learn(values[:3000], labels[:3000])
    assert ((model.score(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.9


@pytest.mark.parametrize("labels", [np.zeros(0), np.ones(5), np.zeros(5)])
def test_one_sided_labels_give_a_constant(labels):
    model = learn(np.zeros((len(labels), len(FEATURES))), labels)
    assert len(set(model.score(np.random.default_rng(0).random((9, len(FEATURES)))))) == 1


def test_empty_tables(spark):
    docs = table(spark, ["a"]).where("false")
    find = benchmark_finder(spark.createDataFrame([], "item_id int, text string"))
    model = fit_quality_model(docs, spark.createDataFrame([], "doc_id int, quality int"))
    got = docs.select(repetition(F.col("text")), find(F.col("text")), quality_score(F.col("text"), model))
    assert got.count() == 0
    some = table(spark, ["a b", None])
    assert {r[0].n_hit for r in some.select(find(F.col("text"))).collect()} == {0}
