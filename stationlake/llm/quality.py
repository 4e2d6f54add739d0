"""A text-quality classifier that people can read: an additive model with pairwise interactions.

The score of a text is a sum of table lookups: one table per feature and one
per chosen pair of features. Cyclic boosting learns them: round after round,
each feature in turn gets a shallow tree fitted to the current errors, whose
steps are added to that feature's table. Once single features are learned, the
pairs that explain most of the remaining errors get two-dimensional tables the
same way. Scoring bins the features and adds up table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.batches import as_text, by_bytes, split_words

# Labelled rows used to learn, at most about this many, chosen by a hash of their id.
MAX_TRAINING_ROWS = 30_000
BINS = 32
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 60, 8
LEARNING_RATE = 0.15
LEAVES = 4
MIN_LEAF_ROWS = 5

CLASSES = {
    "upper": r"\p{Lu}", "digit": r"\p{Nd}", "stop": r"[.!?]", "comma": r"[,;:]", "exclaim": "!",
    "pipe": r"\|", "mark": r"[#*$%&<>@^~=_+{}\[\]\\/]", "quote": "[\"'()-]", "line": "\n",
}
FEATURES = ("words", "word_length", "distinct_words", "top_word", "same_as_last", "repeated_pairs",
            "long_words", "short_words", "distinct_lines", "capitalised", *CLASSES)


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text: sizes as logarithms, the rest as shares."""
    words = split_words(texts)
    starts, codes = words.starts, words.codes.astype(np.int64)
    count = np.diff(starts)
    size = np.maximum(count, 1)
    text = np.repeat(np.arange(len(texts)), count)

    def share(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))[starts]) / size

    vocabulary = max(len(words.vocabulary), 1)
    distinct, n = np.unique(text * vocabulary + codes, return_counts=True)
    owner = distinct // vocabulary
    top = np.zeros(len(texts))
    np.maximum.at(top, owner, n)
    follows = np.concatenate(([False], text[1:] == text[:-1])) if len(text) else np.zeros(0, bool)
    last = np.concatenate(([0], codes[:-1])) if len(codes) else codes
    pairs, n_pairs = np.unique((text * vocabulary + codes)[follows] * vocabulary + last[follows],
                               return_counts=True)
    repeated = np.bincount(pairs // vocabulary // vocabulary, np.where(n_pairs > 1, n_pairs, 0), len(texts))
    lengths = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    length = lengths[codes] if len(codes) else codes
    capital = pc.match_substring_regex(words.vocabulary, r"^\p{Lu}").to_numpy(zero_copy_only=False)
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    n_lines = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    line_keys, _ = np.unique(np.repeat(np.arange(len(texts)), n_lines) * (len(lines) + 1) + lines,
                             return_counts=True)
    chars = np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1)
    columns = [
        np.log1p(count), share(length), np.bincount(owner, minlength=len(texts)) / size, top / size,
        share(follows & (codes == last)), repeated / size, share(length > 12), share(length < 3),
        np.bincount(line_keys // (len(lines) + 1), minlength=len(texts)) / np.maximum(n_lines, 1),
        share(capital[codes] if len(codes) else codes),
        *(pc.count_substring_regex(texts, p).to_numpy(zero_copy_only=False) / chars for p in CLASSES.values()),
    ]
    return np.stack(columns, axis=1) if len(texts) else np.zeros((0, len(FEATURES)))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def grow_steps(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray, leaves: int) -> np.ndarray:
    """Leaf values, one per bin, of a tree that splits a row of bins into at most ``leaves`` runs."""
    g, h, n = (np.concatenate(([0.0], np.cumsum(v))) for v in (gradient, weight, rows))

    def gain(a: int, b: int) -> tuple[float, int]:
        cut = np.arange(a + 1, b)
        if not len(cut):
            return 0.0, a
        left, right = g[cut] - g[a], g[b] - g[cut]
        value = (left**2 / (h[cut] - h[a] + 1) + right**2 / (h[b] - h[cut] + 1)
                 - (g[b] - g[a])**2 / (h[b] - h[a] + 1))
        value[(n[cut] - n[a] < MIN_LEAF_ROWS) | (n[b] - n[cut] < MIN_LEAF_ROWS)] = 0
        best = int(value.argmax())
        return float(value[best]), int(cut[best])

    runs = [(0, len(gradient))]
    while len(runs) < leaves:
        (best, cut), k = max((gain(*run), k) for k, run in enumerate(runs))
        if best <= 0:
            break
        a, b = runs[k]
        runs[k:k + 1] = [(a, cut), (cut, b)]
    out = np.zeros(len(gradient))
    for a, b in runs:
        out[a:b] = _leaf(g[b] - g[a], h[b] - h[a])
    return out


def grow_grid(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values on a grid of two features, and their gain.

    The tree cuts the first feature once and each half once by the second.
    """
    def cumulated(v: np.ndarray) -> np.ndarray:
        return np.pad(v.cumsum(0).cumsum(1), ((1, 0), (1, 0)))

    g, h, n = cumulated(gradient), cumulated(weight), cumulated(rows)
    size = len(gradient)
    best, values = 0.0, np.zeros_like(gradient)
    halves = []
    for low, high in ((np.zeros(size - 1, int), np.arange(1, size)), (np.arange(1, size), np.full(size - 1, size))):
        sg, sh, sn = (v[high] - v[low] for v in (g, h, n))
        left, right = sg[:, 1:-1], sg[:, -1:] - sg[:, 1:-1]
        score = left**2 / (sh[:, 1:-1] + 1) + right**2 / (sh[:, -1:] - sh[:, 1:-1] + 1)
        score[(sn[:, 1:-1] < MIN_LEAF_ROWS) | (sn[:, -1:] - sn[:, 1:-1] < MIN_LEAF_ROWS)] = 0
        halves.append((score.max(axis=1), score.argmax(axis=1) + 1, sg, sh))
    total = halves[0][0] + halves[1][0]
    cut = int(total.argmax())
    best = float(total[cut]) - g[-1, -1]**2 / (h[-1, -1] + 1)
    for (_, at, sg, sh), part in zip(halves, (slice(0, cut + 1), slice(cut + 1, None))):
        k = at[cut]
        values[part, :k] = _leaf(sg[cut, k], sh[cut, k])
        values[part, k:] = _leaf(sg[cut, -1] - sg[cut, k], sh[cut, -1] - sh[cut, k])
    return values, best


@dataclass
class QualityModel:
    """Bin edges, one table of contributions per feature and per pair, and a base score."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, k], side="right") for k, e in enumerate(self.edges)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability that each row of features belongs to a good text."""
        bins = self.bins(values)
        total = np.full(len(values), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def learn(values: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the model. Without rows of both classes it gives every text the share of good ones."""
    good = float(labels.mean()) if len(labels) else 0.5
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) if len(v) else np.zeros(0)
             for v in values.T]
    rate = min(max(good, 1e-3), 1 - 1e-3)
    model = QualityModel(edges, float(np.log(rate / (1 - rate))), np.zeros((len(edges), BINS)))
    if good in (0.0, 1.0) or not len(labels):
        return model
    bins = model.bins(values)
    total = np.full(len(labels), model.base)
    rows = [np.bincount(b, minlength=BINS) for b in bins.T]

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k in range(len(edges)):
            gradient, weight = errors()
            step = LEARNING_RATE * grow_steps(np.bincount(bins[:, k], gradient, BINS),
                                              np.bincount(bins[:, k], weight, BINS), rows[k], LEAVES)
            model.tables[k] += step
            total += step[bins[:, k]]

    def grid(a: int, b: int) -> tuple[np.ndarray, float]:
        cell, (gradient, weight) = bins[:, a] * BINS + bins[:, b], errors()
        return grow_grid(*(np.bincount(cell, v, BINS * BINS).reshape(BINS, BINS)
                           for v in (gradient, weight, np.ones(len(cell)))))

    gains = {(a, b): grid(a, b)[1] for a in range(len(edges)) for b in range(a + 1, len(edges))}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    model.pairs = {pair: np.zeros((BINS, BINS)) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair in chosen:
            step = LEARNING_RATE * grid(*pair)[0]
            model.pairs[pair] += step
            total += step[bins[:, pair[0]], bins[:, pair[1]]]
    return model


def _features_column(texts: pa.Array) -> pa.Array:
    parts = [features(as_text(b.column("text")))
             for b in by_bytes([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", 8 << 20)]
    return pa.array([row for part in parts for row in part], pa.list_(pa.float64()))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
                      label_column: str = "quality") -> QualityModel:
    """Learn from the documents that ``labels`` marks 0 or 1, joined by ``doc_id``.

    At most about ``max_rows`` labelled documents are used, chosen by a hash of
    the id, so that learning takes the same time on any corpus. Ids or labels
    that are NULL and documents without a text teach nothing.
    """
    marks = labels.select(labels["doc_id"].alias("doc_id"), labels[label_column].cast("int").alias("label")).where(
        "doc_id is not null and label in (0, 1)")
    share = min(1.0, max_rows / max(marks.count(), 1))

    def drawn(df: DataFrame) -> DataFrame:
        return df.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    texts = docs.select(docs["doc_id"].cast(marks.schema["doc_id"].dataType).alias("doc_id"),
                        docs["text"].cast("string").alias("text")).where("text is not null")
    measured = drawn(texts).select("doc_id", F.arrow_udf(_features_column, "array<double>")("text").alias("x"))
    rows = measured.join(drawn(marks), "doc_id").orderBy("doc_id", "label").select("x", "label").toArrow()
    values = pc.list_flatten(rows["x"]).to_numpy().reshape(-1, len(FEATURES))
    return learn(values, rows["label"].to_numpy().astype(float))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The model's score of a text, 0 to 1. A NULL text is scored as an empty one."""

    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(features(as_text(b.column("text"))))
                 for b in by_bytes([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", 8 << 20)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return F.arrow_udf(score, "double")(text.cast("string"))
