"""The text operators applied to the tables of a data root.

Each function takes ``(spark, root)``, reads whole tables from
``root/<name>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.contamination import benchmark_finder, is_contaminated
from stationlake.llm.near_duplicates import near_duplicates
from stationlake.llm.packing import pack_documents
from stationlake.llm.page_text import extract_pages
from stationlake.llm.quality import fit_quality_model, quality_score
from stationlake.llm.repetition import passes, repetition
from stationlake.llm.token_counts import count_tokens
from stationlake.llm.token_files import read_token_files, write_token_files
from stationlake.llm.tokenizing import tokenizer_path
from stationlake.session import new_work_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
MIN_QUALITY = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its ids."""
    pieces = pack_documents(table(spark, root, "documents"), tokenizer_path(WORD_VOCABULARY), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents as token files, and read back each document's place and checksum."""
    path = new_work_dir(spark, "token-files")
    write_token_files(table(spark, root, "documents"), path, tokenizer_path(WORD_VOCABULARY), end_id=1)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of a small model."""
    counts = count_tokens(table(spark, root, "documents"), tokenizer_path(BYTE_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of every document, and whether it passes the base rules and the repeat limits."""
    docs = table(spark, root, "documents")
    measured = docs.select("doc_id", repetition(docs["text"]).alias("m"))
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    return measured.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        failed.alias("base_failed"), (~failed & passes(F.col("m"))).alias("kept"),
        "m.covered_words", "m.longest_repeat")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    docs = table(spark, root, "documents")
    find = benchmark_finder(table(spark, root, "benchmark"))
    found = docs.select("doc_id", find(docs["text"]).alias("f"))
    names = F.array_join(F.array_sort(F.transform("f.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "f.n_words", "f.n_hit", F.size("f.items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), is_contaminated(F.col("f")).alias("contaminated"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of ids that is kept from training, by their checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a model learned from labels outside the held-out fifth."""
    docs = table(spark, root, "documents")
    model = fit_quality_model(docs, table(spark, root, "labels").where(~held_out()))
    scored = docs.select("doc_id", quality_score(docs["text"], model).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates; the one with the smallest id is kept."""
    return near_duplicates(table(spark, root, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_pages(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
