"""Benchmark passages in training documents, found by winnowing.

Of every ``SPAN - GRAM + 1`` consecutive word grams of a text the one with the smallest
hash is kept as a fingerprint.  Two texts that share ``SPAN`` consecutive words share all
grams of that window and so its fingerprint, which guarantees that joining the
fingerprints of documents and benchmark items misses no such span.  The hits are then
extended to whole windows and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.llm.common import let, lower_ascii, stored

SPAN = 10
GRAM = 5
WINDOW = SPAN - GRAM + 1
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and characters beyond ASCII, A-Z in lower case."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), SEPARATORS), "")


def grams(w: Column, size: int) -> Column:
    """Hash of the ``size`` words from each position on; none for fewer words."""
    return F.when(F.size(w) >= size, F.transform(
        F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(F.lit(size), *[w[i + n] for n in range(size)])
    )).otherwise(F.expr("array()").cast("array<bigint>"))


def fingerprints(w: Column) -> Column:
    """The smallest gram hash of every window of ``SPAN`` words."""
    return let(grams(w, GRAM), lambda g: F.when(F.size(g) >= WINDOW, F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(g) - WINDOW), lambda i: F.least(*[g[i + n] for n in range(WINDOW)])
    ))).otherwise(F.expr("array()").cast("array<bigint>")))


def passage(w: Column, start: Column, size: int) -> Column:
    return F.struct(
        start.cast("int").alias("start"), (start + size).cast("int").alias("end"), F.array_join(F.slice(w, start + 1, F.lit(size)), " ").alias("passage")
    )


def passages(w: Column, starts: Column, size: int) -> Column:
    return F.transform(starts, lambda start: passage(w, start, size))


def seeds_extended(w: Column, found: Column) -> Column:
    """Starts of the windows that hold a gram whose hash is in ``found``."""
    last = F.size(w) - SPAN
    around = lambda g: F.transform(g, lambda h, i: F.when(
        F.array_contains(found, h) & (last >= 0), F.sequence(F.greatest(i - (WINDOW - 1), F.lit(0)), F.greatest(F.least(i, last), F.lit(0)))))
    return let(grams(w, GRAM), lambda g: F.array_distinct(F.flatten(F.array_compact(around(g)))))


def covered(spans: Column) -> Column:
    """Number of positions inside any of the ``(start, end)`` spans."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(F.array_sort(spans), start, lambda a, s: F.struct(
        F.greatest(a["upto"], s["end"]).alias("upto"),
        (a["total"] + F.greatest(s["end"] - F.greatest(a["upto"], s["start"]), F.lit(0))).alias("total"),
    ), lambda a: a["total"])


def document_key() -> Column:
    """Tells documents apart that share a doc_id but not a text."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_key"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, spark: SparkSession) -> DataFrame:
    """``document``, ``n_hit`` and the sorted ``items`` of each document with a benchmark passage."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    items = stored(items, spark, "decontamination")
    short = [r[0] for r in items.where(F.size("w") < SPAN).select(F.size("w")).distinct().orderBy(F.size("w")).collect()]  # below SPAN values
    w = F.col("w")
    whole = lambda size: F.size(w) == size
    item_keys, item_passages = fingerprints(w), F.when(F.size(w) >= SPAN, passages(w, F.sequence(F.lit(0), F.greatest(F.size(w) - SPAN, F.lit(0))), SPAN))
    for size in short:
        item_keys = F.when(whole(size), grams(w, size)).otherwise(item_keys)
        item_passages = F.when(whole(size), passages(w, F.array(F.lit(0)), size)).otherwise(item_passages)
    keys = stored(items.select(F.explode(item_keys).alias("key")).distinct(), spark, "decontamination")
    known = stored(
        items.select("item", F.explode(item_passages).alias("at")).groupBy("at.passage").agg(F.collect_set("item").alias("items")),
        spark, "decontamination",
    )

    document = document_key().alias("document")
    own_keys = let(words(F.col("text")), lambda w: F.concat(fingerprints(w), *[F.array_distinct(grams(w, size)) for size in short]))
    hits = (
        documents.select(document, F.explode(own_keys).alias("key"))
        .join(keys, "key", "left_semi")
        .groupBy("document").agg(F.collect_set("key").alias("found"))
    )
    hits = stored(hits, spark, "decontamination")

    def matched(w: Column) -> Column:
        exact = [
            passages(w, F.filter(F.transform(grams(w, size), lambda h, i: F.when(F.array_contains("found", h), i)), lambda i: i.isNotNull()), size)
            for size in short
        ]
        return F.concat(passages(w, seeds_extended(w, F.col("found")), SPAN), *exact)

    return (
        documents.select(document, "text").join(hits, "document")
        .select("document", F.explode(let(words(F.col("text")), matched)).alias("at"))
        .select("document", "at.*")
        .join(known, "passage")
        .groupBy("document")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .select("document", covered(F.col("spans")).alias("n_hit"), F.array_sort("items").alias("items"))
    )


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, spark: SparkSession) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``, ``contaminated``.

    A window is ``SPAN`` consecutive words of an item, or the whole of a shorter item.
    ``n_hit`` counts the document's words inside any window's occurrence, ``n_items`` the
    items with one; ``items_sha256`` is the SHA-256 of their ids, sorted as strings and
    joined by commas.  Null and wordless texts, items as well as documents, match nothing.
    Repeated rows each get a row; without items or documents the results are zero or none.
    """
    spans = benchmark_hits(documents, benchmark, spark)
    listed = F.coalesce("items", F.expr("array()").cast("array<string>"))
    count = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), SEPARATORS_ANY_CASE), ""))
    return (
        documents.select(document_key().alias("document"), count.cast("long").alias("n_words"))
        .join(spans, "document", "left")
        .select(
            "document.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(listed).cast("long").alias("n_items"),
            F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, spark: SparkSession) -> DataFrame:
    """``documents`` without those that hold a benchmark passage."""
    found = benchmark_hits(documents, benchmark, spark).select(F.col("document").alias("_document"))
    return documents.withColumn("_document", document_key()).join(found, "_document", "left_anti").select(*documents.columns)
