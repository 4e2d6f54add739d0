"""Quality rules on repetition inside a document.

A suffix array over the words of a text puts equal passages side by side. The
longest common prefix of neighbours gives, for every word, the longest passage
starting there that occurs again in the same text; these are the maximal
repeats. Their spans are united, and a text fails when they cover too much of
it or when one of them is too long. Texts of a batch share one suffix array,
in which passages of different texts never count as equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.llm.batches import as_text, by_bytes, split_words

# Repeats shorter than this are ordinary phrases and cover nothing.
MIN_REPEAT_WORDS = 8
MAX_COVERED = 0.5
MAX_REPEAT_WORDS = 60
WINDOW = 3
SYMBOLS = r"[#*$%&|<>]"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words",
            "longest_repeat")
RESULT = f"struct<{', '.join(f'{m}:bigint' for m in MEASURES)}>"


# Doubling rounds whose ranks are kept, which tell common prefixes of up to 2 ** LEVELS - 1 words.
LEVELS = 6


def repeat_lengths(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage starting there that its text repeats.

    ``codes`` are word codes of several texts, ``starts`` where each begins.
    Suffixes are sorted by prefix doubling. Words whose suffix is already
    alone in its group take no part in later rounds. Common prefixes of
    neighbours come from the ranks of the first rounds; longer ones are
    compared word by word, in one pass over the text.
    """
    n = len(codes)
    longest = np.zeros(n, np.int64)
    if not n:
        return longest
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    end = starts[1:].astype(np.int32)[text]
    levels, rank = [], np.zeros(n, np.int32)
    alive = np.arange(n, dtype=np.int32)
    second, span = text * (int(codes.max()) + 1) + codes, 0
    del text
    while len(alive):
        # A group's rank is the place of its first suffix in sorted order.
        order = np.lexsort((second, rank[alive])) if span else np.argsort(second, kind="stable")
        alive, second = alive[order], second[order]
        old = rank[alive]
        del order
        place = np.arange(len(alive), dtype=np.int32)
        other = np.append(True, old[1:] != old[:-1])
        fresh = other | np.append(True, second[1:] != second[:-1])
        moved = np.maximum.accumulate(place * fresh) - np.maximum.accumulate(place * other)
        if len(levels) < LEVELS:
            rank = rank.copy()
            levels.append(rank)
        elif rank is levels[-1]:
            rank = rank.copy()
        rank[alive] = old + moved
        alone = fresh & np.append(fresh[1:], True)
        alive = alive[~alone]
        span = 2 * span or 1
        after = alive + span
        inside = after < end[alive]
        second = np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
    suffixes = np.empty(n, np.int32)
    suffixes[rank] = np.arange(n, dtype=np.int32)
    # Common prefix of neighbours, from the longest compared length down.
    left, right = suffixes[:-1], suffixes[1:]
    near = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right = left[near], right[near]
    common = np.zeros(len(near), np.int32)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.maximum(a, b) < end[left]
        same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        common[same] += 1 << k
    long = np.flatnonzero(common == (1 << len(levels)) - 1)
    if len(long):
        long = long[np.argsort(right[long])]
        common[long] = long_prefixes(codes, left[long], right[long], end[right[long]], int(common[long[0]]))
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def long_prefixes(codes: np.ndarray, left: np.ndarray, right: np.ndarray, end: np.ndarray,
                  known: int) -> np.ndarray:
    """Common prefixes of neighbours that share ``known`` words or more, in text order of ``right``.

    The next word's suffix shares at most one word less with its neighbour
    than this one's, so no word is compared twice.
    """
    # Views give plain integers one by one, without a list of them all.
    words = memoryview(codes.astype(np.int32))
    found = np.empty(len(left), np.int32)
    common = last = 0
    for i, (a, b, stop) in enumerate(zip(*(memoryview(x.astype(np.int32)) for x in (left, right, end)))):
        common = max(common - (b - last), known)
        last = b
        most = stop - max(a, b)
        while common < most and words[a + common] == words[b + common]:
            common += 1
        found[i] = common
    return found


def covered(longest: np.ndarray, least: int, width: int | None = None) -> np.ndarray:
    """Marks the words inside any repeat of at least ``least`` words (or its first ``width``)."""
    at = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + (longest[at] if width is None else width), -1)
    return np.cumsum(change[:-1]) > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text, named as in the result of ``repetition``."""
    words = split_words(texts)
    starts = words.starts

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[starts])

    longest = repeat_lengths(words.codes, starts)
    sizes = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, np.repeat(np.arange(len(texts)), np.diff(starts)), longest)
    return {
        "n_words": np.diff(starts),
        "word_chars": per_text(sizes[words.codes] if len(words.codes) else longest),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": per_text(covered(longest, WINDOW, WINDOW)),
        "covered_words": per_text(covered(longest, MIN_REPEAT_WORDS)),
        "longest_repeat": most,
    }


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    filled = pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = lines.indices.to_numpy(zero_copy_only=False)
    keep = filled[codes]
    keys = np.sort(text[keep] * np.int64(len(filled)) + codes[keep])
    again = keys[1:][np.diff(keys) == 0] // max(len(filled), 1)
    return np.bincount(again, minlength=len(texts))


def _measures(texts: pa.Array) -> pa.Array:
    parts = []
    for batch in by_bytes([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", 8 << 20):
        found = measure(as_text(batch.column("text")))
        parts.append(pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in found.values()],
                                                names=list(found)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(m, pa.int64()) for m in MEASURES]))


def repetition(text: Column) -> Column:
    """Word, symbol, line and repetition measures of a text, as one struct.

    Words are separated by ASCII white space. ``n_repeat_words`` counts words
    in windows of three words that the text repeats, ``covered_words`` those in
    repeats of ``MIN_REPEAT_WORDS`` or more, and ``longest_repeat`` is the
    longest repeat in words. A NULL, empty or blank text has only zeros.
    """
    return F.arrow_udf(_measures, RESULT)(text.cast("string"))


def passes(measures: Column, max_covered: float = MAX_COVERED,
           max_repeat: int = MAX_REPEAT_WORDS) -> Column:
    """True where repeats neither cover too much of a text nor run too long."""
    return ((measures["covered_words"] <= max_covered * measures["n_words"])
            & (measures["longest_repeat"] <= max_repeat))
