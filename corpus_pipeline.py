"""From raw documents to packed training sequences.

``run(spark, folder)`` reads ``documents`` (and ``labels`` and ``benchmark``) from a folder of
``<table>.parquet`` tables. Each stage works on all documents that the one before kept, and its result
is written to shared storage before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import decontamination, personal_data, queries, simhash, toxicity
from tieout.llm.storage import stored


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id and text, with the whole row beside them in one column, so that no name clashes with an operator's columns."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity models don't reject. Null and empty texts stay, repeated rows are judged alike."""
    corpus, labels = queries.table(spark, folder, "documents"), queries.training_labels(spark, folder)
    return toxicity.toxicity(_packed(docs), corpus, labels).where("predicted = 0").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies. All texts without words are one group."""
    groups = simhash.near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item. Null and empty texts hold none."""
    leaks = stored(decontamination.find_leaks(docs, queries.table(spark, folder, "benchmark")), "leaks")
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text. Null texts stay null."""
    found = personal_data.find_personal_data(_packed(docs)).withColumn("text", personal_data.redacted())
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return found.select(*[new.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token pieces with their place in the fewest training sequences. A null text is just its end token."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
