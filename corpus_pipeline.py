"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists them in order. Each takes ``(spark, docs, root)`` and works on
everything the stage before it kept; all but the last return the columns of
the documents table. ``run`` writes each stage's result and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import queries
from stationlake.llm.contamination import benchmark_finder, is_contaminated
from stationlake.llm.line_chunks import remove_shared_passages
from stationlake.llm.near_duplicates import near_duplicates
from stationlake.llm.packing import pack_documents
from stationlake.llm.quality import fit_quality_model, quality_score
from stationlake.llm.storage import stored
from stationlake.llm.tokenizing import tokenizer_path
from stationlake.operators.joins import checked_broadcast


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model, learned from the labels, does not reject."""
    labels = queries.table(spark, root, "labels").where(~queries.held_out())
    model = fit_quality_model(docs, labels)
    return docs.where(quality_score(docs["text"], model) >= queries.MIN_QUALITY)


def without_shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents, with passages cut out that an earlier one holds."""
    cleaned = remove_shared_passages(docs).drop("removed_chars")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    groups = near_duplicates(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    # Copies are few and only their ids are needed, so texts stay where they are.
    return docs.join(checked_broadcast(copies), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of."""
    find = benchmark_finder(queries.table(spark, root, "benchmark"))
    return docs.where(~is_contaminated(find(docs["text"])))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The remaining documents as pieces of training sequences, with their token ids."""
    return pack_documents(docs, tokenizer_path(queries.WORD_VOCABULARY), end_id=2)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_shared_passages),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = queries.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
