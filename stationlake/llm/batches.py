"""Arrow helpers shared by the text operators: byte-bounded batches and word arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_bytes(batches: Iterable[pa.RecordBatch], column: str,
             limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Slice record batches so that the texts of ``column`` in each total at most ``limit`` bytes.

    A single text longer than the limit forms a slice of its own. Slices
    share the batch's memory.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def as_text(values: pa.Array) -> pa.Array:
    """The column as strings, NULL as the empty text."""
    return pc.fill_null(values.cast(pa.string()), "")


@dataclass(frozen=True)
class Words:
    """The words of several texts: ``codes[starts[i]:starts[i + 1]]`` are those of text ``i``.

    A code is a position in ``vocabulary``, which holds each distinct word once.
    """

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space (space, tab to carriage return)."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    filled = pc.greater(pc.binary_length(flat), 0)
    starts = np.concatenate(([0], np.cumsum(counts)))
    # Leading and trailing white space leaves empty pieces; they are no words.
    kept = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)))
    encoded = flat.filter(filled).dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False), kept[starts], encoded.dictionary)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated index ranges ``starts[i] .. starts[i] + lengths[i] - 1``."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)
