"""The text-corpus operators applied to the tables of a folder, each as ``job(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.llm import (
    decontamination,
    language,
    lines,
    packing,
    personal,
    phrases,
    pieces,
    quality,
    secrets,
    simhash,
    vectors,
    warc,
)
from segmentflow.sources.tables import read_table


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back, a row per record."""
    return warc.archive_round_trip(read_table(spark, root, "pages"), spark)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal.find_personal_data(read_table(spark, root, "documents"), spark)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    rows = read_table(spark, root, "embeddings")
    return vectors.top_k(rows, rows.where("vec_id % 100 = 0"), spark)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the training."""
    documents = read_table(spark, root, "documents")
    model = language.fit_languages(documents.where(~language.held_out(F.col("doc_id"))))
    rows = documents.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "text")
    return language.identify_language(rows, model, spark).drop("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out of the training."""
    return quality.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), spark)


def document_line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the lines that repeat an earlier line of any document exactly or within one edit."""
    return lines.line_report(read_table(spark, root, "documents"), spark)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), spark)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    return decontamination.find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), spark)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 4,096 ids."""
    return packing.pack_documents(read_table(spark, root, "documents"), spark, tokenizer_file())


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: assignments, access keys, hexadecimal and random-looking strings."""
    return secrets.find_secrets(read_table(spark, root, "documents"))


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language that stand out most from the counts of their parts."""
    return phrases.mine_phrases(read_table(spark, root, "documents"), spark)


def document_piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_texts(read_table(spark, root, "documents"), model_file)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
