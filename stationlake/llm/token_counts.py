"""Token counts of documents, for budgets and length limits, without keeping any ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stationlake.llm.batches import as_text, by_bytes
from stationlake.llm.tokenizing import token_lengths


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row.

    Each task takes its rows in slices of equal bytes, cuts long texts at
    spaces where no token can cross, and returns only lengths from Python.
    ``tokenizer`` is the path of a byte-level BPE file. A NULL or empty text
    has 0 bytes and 0 tokens; repeated rows are counted each; a NULL id is
    kept; other columns are ignored. No row moves between tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            texts = as_text(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()),
                 pa.array(token_lengths(texts, tokenizer), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
