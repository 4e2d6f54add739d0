"""Finding benchmark questions and answers inside documents.

Every run of 13 words of a benchmark item becomes a pattern of one Aho-Corasick
automaton, which reads each document once, however many items there are.
Matching ignores case and punctuation; hits are mapped back to the characters
of the original text, so they can be shown or cut out.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
# Benchmark text in one automaton. Larger benchmarks are searched in turns.
AUTOMATON_BYTES = 32 << 20

# A word is a run of ASCII letters and digits and of any other characters beyond ASCII.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
               for c in range(256))


def normalised(text: str) -> tuple[str, int]:
    """Lower-case words between single spaces, one character per UTF-8 byte, and their number."""
    words = text.encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    return f" {b' '.join(words).decode('latin-1')} ", len(words)


def item_windows(text: str, size: int = WINDOW_WORDS) -> list[tuple[str, int]]:
    """The distinct patterns of an item with their words: its windows, or the whole if it is shorter."""
    words = normalised(text)[0].split(" ")[1:-1] if text else []
    if not words or words == [""]:
        return []
    width = min(size, len(words))
    return [(f" {' '.join(words[i:i + width])} ", width)
            for i in range(len(words) - width + 1)]


class Patterns:
    """The automaton of some items; values lead to the items that hold a window."""

    def __init__(self, items: list[tuple[int, str]]):
        found: dict[str, tuple[int, set[int]]] = {}
        for number, text in items:
            for pattern, width in item_windows(text):
                found.setdefault(pattern, (width, set()))[1].add(number)
        self.automaton = ahocorasick.Automaton()
        for pattern, value in found.items():
            self.automaton.add_word(pattern, value)
        if found:
            self.automaton.make_automaton()

    def search(self, text: str, inside: np.ndarray | None, numbers: set[int]) -> np.ndarray | None:
        """Add the items found in a normalised text, and mark the words inside their windows."""
        if not len(self.automaton):
            return inside
        spaces = None
        for end, (width, items) in self.automaton.iter(text):
            if spaces is None:
                spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
                inside = np.zeros(len(spaces) - 1, bool) if inside is None else inside
            last = int(np.searchsorted(spaces, end))
            inside[last - width:last] = True
            numbers |= items
        return inside


@lru_cache(maxsize=1)
def broadcast_patterns(items: Broadcast) -> Patterns:
    """The automaton of broadcast items, built once per worker process."""
    return Patterns(items.value)


def spans(text: str, inside: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the original text that cover runs of marked words."""
    out: list[dict[str, int]] = []
    for k, word in enumerate(_WORD.finditer(text)):
        if inside[k]:
            if k and inside[k - 1]:
                out[-1]["end"] = word.end()
            else:
                out.append({"start": word.start(), "end": word.end()})
    return out


def benchmark_finder(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text"):
    """A function from a text column to what it holds of ``benchmark``.

    The result is a struct: ``n_words``; ``n_hit``, the words inside any
    occurrence of a window; ``items``, the ids of the items found; ``spans``,
    where in the text they are. Items of fewer than 13 words are one window;
    items without words match nothing. Rows with the same id are one item; an
    item without an id is found under NULL. A NULL text has no words.

    Benchmarks are fixed sets of questions, far smaller than a corpus. Each
    ``AUTOMATON_BYTES`` of them get a broadcast of their own and are searched
    in turn, so a worker holds one automaton at a time.
    """
    spark = benchmark.sparkSession
    rows = benchmark.select(benchmark[id_column].alias("id"), benchmark[text_column].cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    items = rows.where("text is not null").orderBy("id", "text").collect()
    ids = list(dict.fromkeys(r.id for r in items))
    number = {key: k for k, key in enumerate(ids)}
    slices, size = [[]], 0
    for r in items:
        if size > AUTOMATON_BYTES:
            slices.append([])
            size = 0
        slices[-1].append((number[r.id], r.text))
        size += len(r.text)
    shared = [spark.sparkContext.broadcast(s) for s in slices]
    result = (f"struct<n_words:bigint, n_hit:bigint, items:array<{id_type}>, "
              "spans:array<struct<start:int, end:int>>>")

    @F.arrow_udf(result)
    def find(texts: pa.Array) -> pa.Array:
        plain = [normalised(t.as_py() or "") for t in texts]
        inside: list[np.ndarray | None] = [None] * len(plain)
        numbers: list[set[int]] = [set() for _ in plain]
        for part in shared:
            search = broadcast_patterns(part).search
            for i, (text, _) in enumerate(plain):
                inside[i] = search(text, inside[i], numbers[i])
        return pa.array([
            {"n_words": n, "n_hit": 0 if hit is None else int(hit.sum()),
             "items": [ids[x] for x in sorted(found)],
             "spans": [] if hit is None else spans(texts[i].as_py(), hit)}
            for i, ((_, n), hit, found) in enumerate(zip(plain, inside, numbers))])

    def finder(text: Column) -> Column:
        return find(text.cast("string"))

    return finder


def is_contaminated(found: Column) -> Column:
    """True where benchmark passages make up a twentieth of a text or more."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
