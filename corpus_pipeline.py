"""From raw documents to packed training sequences, in stages that each read the last one's output.

A stage is a function of the session, the documents and the folder with the other tables.
All but the last return the columns of the documents they get.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.llm import decontamination, language, lines, packing, simhash
from segmentflow.llm.common import stored
from segmentflow.llm.queries import tokenizer_file
from segmentflow.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents with a recognised language; one without a label gets the prediction.

    If no document teaches a language, all texts with letters stay, without a label.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("document"), "text")  # apart from the columns that the prediction adds
    recognised = language.identify_language(rows, model, spark).where(F.col("lang_pred") != language.UNKNOWN)
    own = {c: F.col("document")[c] for c in docs.columns}
    return recognised.select(*[c.alias(name) for name, c in (own | {"lang": F.coalesce(own["lang"], "lang_pred")}).items()])


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that repeat an earlier one; ``n_chars`` follows the text."""
    cut = lines.drop_repeated_lines(docs, spark)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, spark)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), spark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents, packed into sequences of 4,096 ids."""
    return packing.pack_documents(docs, spark, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify languages", identify_languages),
    ("deduplicate lines", deduplicate_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("decontaminate", decontaminate),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the folder's documents; each stage's output is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), spark, "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
