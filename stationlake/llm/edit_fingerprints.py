"""Document fingerprints that tell how far two texts are apart in edits, by Order MinHash.

Plain MinHash compares sets, so a text whose parts are swapped looks unchanged.
Here each of a text's runs of ``RUN`` characters carries the number of times it
occurred before, which makes repeats distinct. Hashes deal the runs to
``SKETCHES`` groups, and each group selects its ``SELECTED`` minimal ones, puts
them back into text order and hashes the row. Two texts agree in a group only
if they hold the same selected runs in the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.llm.batches import as_text, by_bytes

RUN = 8
SELECTED = 2
GROUP_BITS = 6
SKETCHES = 1 << GROUP_BITS
REST = (1 << 32 - GROUP_BITS) - 1
# Runs per group that are looked at first.
CANDIDATES = 16
# Bytes of text hashed together. Arrays of this length stay in the processor's cache, and
# text, hash and place fit into 64 bits.
BATCH_BYTES = 1 << 15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers over the whole word."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def run_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit hash of the run that starts at each character, and the characters of each text.

    The end of a text is padded, so that runs there are shorter.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    padding = "\0" * (RUN - 1)
    joined = (padding.join(texts) + padding).encode("utf-32-le", "surrogatepass")
    hashes = np.frombuffer(joined, "<u4").astype(np.uint64) + np.uint64(1)
    width = 1
    while width < RUN:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64))
        hashes = hashes[:-width] * factor + hashes[width:]
        width *= 2
    ends = np.cumsum(lengths + RUN - 1) - (RUN - 1)
    own = [hashes[end - n:end] for n, end in zip(lengths.tolist(), ends.tolist())]
    return mixed(np.concatenate(own)) >> np.uint64(32), lengths


def places_in_group(changes: np.ndarray) -> np.ndarray:
    """Each element's place in its group; ``changes`` marks, from the second element on, where one starts."""
    at = np.arange(len(changes) + 1)
    return at - np.maximum.accumulate(np.where(np.r_[True, changes], at, 0))


def numbered_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and 32-bit hash of every run, in which its earlier occurrences in the text count."""
    hashes, lengths = run_hashes(texts)
    keys = np.sort(hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64))
    place, run = keys & np.uint64(0xFFFFFFFF), keys >> np.uint64(32)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), lengths)[place]
    repeats = np.flatnonzero((run[1:] == run[:-1]) & (text[1:] == text[:-1])) + 1
    # Consecutive repeats belong to one run of characters.
    occurrence = places_in_group(np.diff(repeats) > 1) + 1 if len(repeats) else repeats
    run[repeats] = mixed(run[repeats] << np.uint64(32) | occurrence.astype(np.uint64)) >> np.uint64(32)
    return text, place, run


def sketches(texts: list[str]) -> np.ndarray:
    """A row of ``SKETCHES`` 16-bit values per text; 0 stands for a group without runs."""
    selected = np.zeros((len(texts) * SKETCHES, SELECTED), np.uint64)
    if any(texts):
        text, place, run = numbered_runs(texts)
        # Of a long text only small hashes can be minimal; should a group hold too few of
        # them, all are taken.
        runs = np.bincount(text.view(np.int64), minlength=len(texts))
        bound = np.minimum(CANDIDATES * SKETCHES / np.maximum(runs, 1), 1.0) * (REST + 1)
        small = np.flatnonzero((run & np.uint64(REST)) < bound.astype(np.uint64)[text])
        group = text[small] << np.uint64(GROUP_BITS) | run[small] >> np.uint64(32 - GROUP_BITS)
        held = np.bincount(group.view(np.int64), minlength=len(selected)).reshape(-1, SKETCHES)
        if (held[runs > CANDIDATES * SKETCHES] < SELECTED).any():
            small = slice(None)
        # Text and hash, whose first bits are the group, then the place, which breaks ties.
        place_bits = np.uint64(len(run).bit_length())
        keys = np.sort((text[small] << np.uint64(32) | run[small]) << place_bits | place[small])
        group = (keys >> (place_bits + np.uint64(32 - GROUP_BITS))).view(np.int64)
        keys, group = (x[places_in_group(group[1:] != group[:-1]) < SELECTED] for x in (keys, group))
        in_text = np.lexsort((keys & ((np.uint64(1) << place_bits) - np.uint64(1)), group))
        selected[group, places_in_group(group[1:] != group[:-1])] = (
            keys[in_text] >> place_bits & np.uint64(0xFFFFFFFF)) + np.uint64(1)
    rows = np.zeros(len(selected), np.uint64)
    for column in selected.T:
        rows = mixed(rows * np.uint64(31) + column)
    values = np.maximum(rows >> np.uint64(48), np.uint64(1))
    return np.where(selected[:, 0] > 0, values, 0).astype(">u2").reshape(-1, SKETCHES)


def _fingerprints(texts: pa.Array) -> pa.Array:
    out = []
    for batch in by_bytes([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", BATCH_BYTES):
        out += [row.tobytes().hex() for row in sketches(as_text(batch.column("text")).to_pylist())]
    return pa.array(out, pa.string())


def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    both = pa.array(np.logical_and(*(side.is_valid().to_numpy(zero_copy_only=False) for side in (left, right))))
    a, b = (np.frombuffer(bytes.fromhex("".join(side.filter(both).to_pylist())), ">u2").reshape(-1, SKETCHES)
            for side in (left, right))
    used = ((a > 0) | (b > 0)).sum(axis=1)
    same = ((a == b) & (a > 0)).sum(axis=1)
    values = np.full(len(left), np.nan)
    values[both.to_numpy(zero_copy_only=False)] = np.where(used > 0, same / np.maximum(used, 1), 1.0)
    return pa.array(values, pa.float64(), from_pandas=True)


def fingerprint(text: Column) -> Column:
    """The signature of a whole text, as hexadecimal digits.

    Equal texts have equal signatures. NULL counts as empty; the empty text has
    a signature of its own, all zeros.
    """
    return F.arrow_udf(_fingerprints, "string")(text.cast("string"))


def likeness(left: Column, right: Column) -> Column:
    """The share of groups in which two signatures agree, from 0 to 1; NULL if either is.

    Groups that are empty in both don't count; two empty texts are alike.
    """
    return F.arrow_udf(_likeness, "double")(left, right)
