"""Training-ready token files: concatenated ids with Elias-Fano document boundaries.

A file set is a Parquet folder whose rows are segments of about a million
ids. A segment holds the ids of its documents back to back (16 bits each when
the vocabulary allows it) and where each document ends, as an Elias-Fano code:
about two bits and the logarithm of the mean document length per document,
instead of a 64-bit table. Segments are in ascending document order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stationlake.llm.batches import as_text, by_bytes
from stationlake.llm.tokenizing import spaceless_encoder

SEGMENT_TOKENS = 1 << 20
# Bits of the upper part between two entries of the select directory.
BLOCK_BITS = 512

SEGMENTS = ("part int, segment int, first_token bigint, n_tokens bigint, id_bytes int, ids binary, "
            "n_docs int, low_bits int, lower binary, upper binary, directory binary, doc_ids array<{id}>")


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of ``size`` integers in near-minimal space.

    The ``low_bits`` lowest bits of each value are packed side by side; the
    rest is one bit vector in which value ``i`` sets bit ``(value >> low_bits) + i``.
    ``directory`` counts the set bits before each block, so that ``select``
    reads one block per value asked for.
    """

    size: int
    low_bits: int
    lower: bytes
    upper: bytes
    directory: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        size = len(values)
        top = int(values[-1]) if size else 0
        low_bits = max(0, (top // max(size, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        bits = np.zeros((((top >> low_bits) + size) // BLOCK_BITS + 1) * BLOCK_BITS, np.uint8)
        bits[(values >> low_bits) + np.arange(size)] = 1
        ones = bits.reshape(-1, BLOCK_BITS).sum(axis=1, dtype=np.uint32)
        return cls(size, low_bits, np.packbits(low.astype(np.uint8).ravel()).tobytes(),
                   np.packbits(bits).tobytes(), (np.cumsum(ones, dtype=np.uint32) - ones).tobytes())

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at the given positions."""
        index = np.asarray(index, np.int64)
        out = np.empty(len(index), np.int64)
        directory = np.frombuffer(self.directory, np.uint32)
        blocks = np.frombuffer(self.upper, np.uint8).reshape(-1, BLOCK_BITS // 8)
        lower = np.frombuffer(self.lower, np.uint8)
        for at in range(0, len(index), 4096):
            i = index[at:at + 4096]
            block = np.searchsorted(directory, i, side="right") - 1
            ones = np.cumsum(np.unpackbits(blocks[block], axis=1), axis=1, dtype=np.int32)
            place = (ones > (i - directory[block])[:, None]).argmax(axis=1)
            value = block * BLOCK_BITS + place - i
            low = np.zeros(len(i), np.int64)
            for b in range(self.low_bits):
                bit = i * self.low_bits + b
                low |= ((lower[bit >> 3] >> (7 - (bit & 7))) & 1).astype(np.int64) << b
            out[at:at + 4096] = (value << self.low_bits) | low
        return out


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write a file set to ``path``.

    Rows are spread over tasks by ranges of ``doc_id`` and sorted within each,
    so the file set as a whole is in ascending order, a NULL id first and rows
    with equal ids in the order of their texts. A NULL or empty text holds only
    the end id. An empty table gives an empty file set.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), spaceless_encoder(tokenizer)
        id_type = np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        segment = first = 0
        for batch in by_bytes(batches, "text", SEGMENT_TOKENS * 4):
            ids, starts = encoder.encode(as_text(batch.column("text")))
            ends = starts[1:]
            ids = np.insert(ids, ends, end_id).astype(id_type)
            bounds = EliasFano.encode(ends + np.arange(1, len(ends) + 1))
            row = {"part": part, "segment": segment, "first_token": first, "n_tokens": len(ids),
                   "id_bytes": ids.itemsize, "ids": ids.tobytes(), "n_docs": bounds.size,
                   "low_bits": bounds.low_bits, "lower": bounds.lower, "upper": bounds.upper,
                   "directory": bounds.directory, "doc_ids": batch.column("doc_id").to_pylist()}
            yield pa.RecordBatch.from_pylist([row], schema=schema)
            segment, first = segment + 1, first + len(ids)

    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType
    schema = pa.schema([
        ("part", pa.int32()), ("segment", pa.int32()), ("first_token", pa.int64()),
        ("n_tokens", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary()),
        ("n_docs", pa.int32()), ("low_bits", pa.int32()), ("lower", pa.binary()),
        ("upper", pa.binary()), ("directory", pa.binary()),
        ("doc_ids", pa.list_(to_arrow_type(id_type)))])
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SEGMENTS.format(id=id_type.simpleString()))
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it in the whole set;
    ``ids`` are its ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                get = {name: row[name].as_py() for name in row if name != "doc_ids"}
                bounds = EliasFano(get["n_docs"], get["low_bits"], get["lower"], get["upper"],
                                   get["directory"])
                ends = bounds.select(np.arange(bounds.size))
                starts = np.concatenate(([0], ends[:-1]))
                wide = np.frombuffer(get["ids"], f"<u{get['id_bytes']}").astype("<u4")
                offsets = pa.array(np.concatenate((starts, ends[-1:])) * 4, pa.int32())
                ids = pa.Array.from_buffers(pa.binary(), bounds.size,
                                            [None, offsets.buffers()[1], pa.py_buffer(wide)])
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array([get["part"]] * bounds.size, pa.int32()),
                     pa.array(starts + get["first_token"]), pa.array(ends - starts), ids],
                    names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])

    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    docs = files.mapInArrow(decode, f"doc_id {id_type}, part int, start_in_part bigint, "
                                    "n_tokens bigint, ids binary")
    # One row per write task: small enough to sort in one place and to broadcast.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return docs.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")
