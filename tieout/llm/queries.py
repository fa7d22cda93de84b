"""The text jobs over a folder of ``<table>.parquet`` tables, each called as ``job(spark, folder)``.

``TOKENIZER_DIR`` names the folder of public tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import (
    collocations,
    decontamination,
    markov,
    packing,
    pages,
    personal_data,
    phrase_prints,
    repeated_passages,
    shingle_join,
    simhash,
    token_files,
    toxicity,
)
from tieout.sources.paths import fresh_dir
from tieout.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 3
MAX_BITS = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token files; where each lies and its ids' checksum, read back."""
    target = fresh_dir(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), tokenizer_path(), target, end_id=2)
    return token_files.read_tokens(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their place in the fewest training sequences."""
    return pack_documents(table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_path(), end_id=0, capacity=SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document keeps once passages of 20 words seen earlier are gone."""
    kept = repeated_passages.remove_repeats(table(spark, folder, "documents"), size=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    return simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document's fingerprint is to those of an edited version and of the next document."""
    return phrase_prints.compare_with_edits(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a document, with the best window and its similarity."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def _remainder(parts: int) -> Column:
    """A document's fixed share of ``parts``, by which rows are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels is held out from training."""
    docs = table(spark, folder, "documents")
    found = toxicity.toxicity(docs, docs, training_labels(spark, folder))
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", "predicted")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that toxicity models may learn from."""
    return table(spark, folder, "labels").where(_remainder(4) != 2).select("doc_id", "toxic")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a language model; a seventh is held out from training."""
    docs = table(spark, folder, "documents")
    found = markov.score_texts(docs, _remainder(7) != 2)
    return found.withColumn("held_out", _remainder(7) == 2)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article's text of every web page."""
    return pages.extract(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: by the rules alone, and with what the model adds."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    counts = [personal_data.amount("base", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    base = F.sha2(personal_data.written("base"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, personal_data.written("spans").alias("spans"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most notably."""
    return collocations.collocations(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of documents with mostly the same word sequences."""
    return shingle_join.similar_documents(table(spark, folder, "documents"))
