"""Packing documents into training sequences of related texts.

A window that mixes unrelated documents teaches a model to ignore its context.
Here every window starts with a seed document, and a BM25 index over token ids
returns the unused documents most like it, which fill the rest of the window.
The index is sharded by content: documents are sorted by the rarest terms that
they share with others, wherever in the corpus those are, and cut into shards
of a bounded number of tokens. Term weights come from the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stationlake.llm.batches import as_text, by_bytes, ranges
from stationlake.llm.tokenizing import load_tokenizer, spaceless_encoder
from stationlake.session import new_work_dir

SHARD_TOKENS = 4_000_000
# The seed's rarest terms form its query, the others a second one once these find
# nothing more. Neighbours come in steps of this many.
QUERY_TERMS = 64
NEIGHBOURS = 32
K1, B = 1.2, 0.75


def document_terms(ids: np.ndarray, starts: np.ndarray,
                   vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct terms: the document, the term, and how often it occurs there."""
    n = len(starts) - 1
    # Half as wide numbers sort about twice as fast.
    wide = np.uint32 if n * vocabulary < 1 << 32 else np.uint64
    keys = np.sort(np.repeat(np.arange(n, dtype=wide) * wide(vocabulary), np.diff(starts)) + ids)
    first = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    doc, term = np.divmod(keys[first], wide(vocabulary))
    return doc.astype(np.int32), term.astype(ids.dtype), np.diff(first, append=len(keys)).astype(np.float32)


def rarest_terms(ids: np.ndarray, starts: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """One number per document, from the two terms of least rank that it holds; none is empty."""
    ranks = rank[ids]
    least = np.minimum.reduceat(ranks, starts[:-1])
    ranks[ranks == np.repeat(least, np.diff(starts))] = len(rank)
    return least * (len(rank) + 1) + np.minimum.reduceat(ranks, starts[:-1])


class ShardIndex:
    """BM25 postings of one shard, which forgets documents once they are used."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, idf: np.ndarray, mean_length: float):
        n, lengths = len(starts) - 1, np.diff(starts)
        doc, term, tf = document_terms(ids, starts, len(idf))
        length_factor = (K1 * (1 - B + B * lengths / mean_length)).astype(np.float32)
        weight = idf[term] * tf * np.float32(K1 + 1) / (tf + length_factor[doc])
        by_term = np.argsort(term, kind="stable")
        self.docs, self.weights = doc[by_term], weight[by_term]
        self.postings = np.concatenate(([0], np.cumsum(np.bincount(term, minlength=len(idf)))))
        self.terms, self.term_starts = term, np.searchsorted(doc, np.arange(n + 1))
        self.idf, self.unused = idf, np.ones(n, bool)

    def neighbours(self, seed: int) -> np.ndarray:
        """Up to ``NEIGHBOURS`` unused documents that share a term with ``seed``, most similar first."""
        terms = self.terms[self.term_starts[seed]:self.term_starts[seed + 1]]
        queries = [terms]
        if len(terms) > QUERY_TERMS:
            queries = np.split(terms[np.argpartition(-self.idf[terms], QUERY_TERMS)], [QUERY_TERMS])
        best = np.array([], np.int64)
        for query in queries:
            first = self.postings[query]
            at = ranges(first, self.postings[query + 1] - first)
            scores = np.bincount(self.docs[at], self.weights[at], len(self.unused)) * self.unused
            best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS \
                else np.arange(len(scores))
            best = best[scores[best] > 0]
            if len(best):
                return best[np.lexsort((best, -scores[best]))]
        return best


def window_order(index: ShardIndex, lengths: np.ndarray, window: int) -> np.ndarray:
    """Every document of a shard once, ordered so that windows cut from the row hold neighbours.

    The document that crosses a window's end is the seed of the next window.
    Where a seed has no unused neighbours left, the next unused document
    becomes the seed of the remaining room.
    """
    order: list[int] = []
    filled, upcoming, seed = 0, 0, -1

    def place(doc: int) -> None:
        nonlocal filled
        index.unused[doc] = False
        order.append(doc)
        filled += int(lengths[doc])

    while len(order) < len(lengths):
        if seed < 0:
            while not index.unused[upcoming]:
                upcoming += 1
            seed = upcoming
            place(seed)
        end = -(-filled // window) * window
        while filled < end and len(found := index.neighbours(seed)):
            for doc in found:
                place(int(doc))
                if filled >= end:
                    break
        seed = order[-1] if filled > end else -1
    return np.array(order, np.int64)


def sequence_ends(total: int, window: int) -> np.ndarray:
    """Where sequences end in a row of ``total`` tokens.

    All are full windows, but for the rest at the end, which is cut at powers
    of two: batches of such lengths need no padding.
    """
    full = total // window
    rest = [1 << b for b in range(window.bit_length(), -1, -1) if (total - full * window) >> b & 1]
    return np.cumsum([window] * full + rest, dtype=np.int64)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens.

    Returns the pieces: ``doc_id``, ``start`` and ``length`` within the
    document's tokens, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence. Each document ends with
    ``end_id``; a NULL or empty text is that id alone. Repeated rows are packed
    each, a NULL id is kept, an empty table gives no pieces, and other columns
    are ignored. Documents are tokenized once, into the shared work folder.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType
    vocabulary = load_tokenizer(tokenizer).get_vocab_size()
    width = np.uint16 if vocabulary <= 1 << 16 else np.uint32

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = spaceless_encoder(tokenizer)
        for batch in by_bytes(batches, "text"):
            ids, starts = encoder.encode(as_text(batch.column("text")))
            ids = np.insert(ids, starts[1:], end_id).astype(width)
            starts = starts + np.arange(len(starts))
            # The batch's counts travel with its first row.
            terms = np.bincount(document_terms(ids, starts, vocabulary)[1], minlength=vocabulary)
            counts = np.concatenate((terms, [batch.num_rows, len(ids)])).astype("<i8").tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), binary_array(ids, starts * ids.itemsize),
                 pa.array([counts] + [None] * (batch.num_rows - 1), pa.binary())], names=["doc_id", "ids", "counts"])

    path = new_work_dir(spark, "packing")
    (rows.mapInArrow(encode, f"doc_id {id_type.simpleString()}, ids binary, counts binary")
     .write.option("compression", "zstd").parquet(path))
    encoded = spark.read.parquet(path)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(vocabulary + 2, np.int64)
        for batch in batches:
            for counts in batch.column("counts").to_pylist():
                found += np.frombuffer(counts, "<i8")
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["term", "n"])

    # One row per vocabulary entry, however large the corpus is.
    totals = np.zeros(vocabulary + 2)
    for term, n in (encoded.where("counts is not null").select("counts").mapInArrow(summed, "term bigint, n bigint")
                    .groupBy("term").agg(F.sum("n")).collect()):
        totals[term] = n
    frequency, n_docs, mean_length = totals[:-2], totals[-2], totals[-1] / max(totals[-2], 1)
    idf = np.log1p((n_docs - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
    # Terms that no two documents share come last.
    rank = np.argsort(np.argsort(np.where(frequency > 1, frequency, np.inf), kind="stable"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaceless_encoder.cache_clear()
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("key", pa.array(rarest_terms(*id_arrays(batch.column("ids"), width), rank)))

    columns = f"doc_id {id_type.simpleString()}, ids binary"
    related = (encoded.select("doc_id", "ids").mapInArrow(keyed, f"{columns}, key bigint")
               .repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id").select("doc_id", "ids"))
    schema = pa.schema([
        ("doc_id", to_arrow_type(id_type)), ("start", pa.int64()), ("length", pa.int64()),
        ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
        ("offset", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        for shard in shards(batches, width):
            ids, starts = id_arrays(shard.column("ids"), width)
            lengths = np.diff(starts)
            order = window_order(ShardIndex(ids, starts, idf, mean_length), lengths, window)
            doc_ends = np.cumsum(lengths[order])
            ends = sequence_ends(len(ids), window)
            cuts = np.union1d(doc_ends, ends)
            begins = np.concatenate(([0], cuts[:-1]))
            doc = np.searchsorted(doc_ends, begins, side="right")
            own = np.searchsorted(ends, begins, side="right")
            start, length = begins - (doc_ends - lengths[order])[doc], cuts - begins
            source = order[doc]
            for at in range(0, len(cuts), 4096):
                part = slice(at, at + 4096)
                piece_ids = ids[ranges(starts[source[part]] + start[part], length[part])].astype("<u4")
                offsets = np.concatenate(([0], np.cumsum(length[part]))) * 4
                yield pa.RecordBatch.from_arrays(
                    [shard.column("doc_id").take(pa.array(source[part])), pa.array(start[part]),
                     pa.array(length[part]), binary_array(piece_ids, offsets),
                     pa.array(lengths[source[part]]), pa.array(sequence + own[part]),
                     pa.array(begins[part] - (ends - np.diff(ends, prepend=0))[own[part]])],
                    schema=schema)
            sequence += len(ends)

    return related.mapInArrow(
        pack, f"doc_id {id_type.simpleString()}, start bigint, length bigint, ids binary, "
              "doc_tokens bigint, sequence_id bigint, offset bigint")


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte strings cut from ``values`` at the given byte offsets."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])


def id_arrays(column: pa.Array, width: type) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated ids of a binary column, and where each row starts."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    size = np.dtype(width).itemsize
    ids = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].view(width)
    return ids, (offsets - offsets[0]).astype(np.int64) // size


def shards(batches: Iterator[pa.RecordBatch], width: type) -> Iterator[pa.RecordBatch]:
    """Join record batches into shards of about ``SHARD_TOKENS`` tokens."""
    limit = SHARD_TOKENS * np.dtype(width).itemsize
    held, size = [], 0
    for batch in by_bytes(batches, "ids", limit):
        held.append(batch)
        size += batch.column("ids").nbytes
        if size >= limit:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)
