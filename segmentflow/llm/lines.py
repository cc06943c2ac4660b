"""Removal of repeated and nearly repeated lines across documents.

Lines within one character edit are found by deletion neighbourhoods: if two lines differ
by one replaced, inserted or missing character, then deleting one character from one or
both gives the same text.  Each line emits a hash of every such variant with the deleted
position; equal variants meet, and the edit distance of what met is verified.

Only lines that can have a partner emit variants: with one edit, either the first or the
second half of the shorter line is intact in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentflow.llm.common import let, look_up, stored

PIECE = 256


def half_keys(line: Column) -> Column:
    """Hashes of the halves that one edit leaves intact, for partners of each possible length."""
    keys = []
    for shorter in (F.length(line), F.length(line) - 1):
        half = F.floor(shorter / 2).cast("int")
        keys += [
            F.xxhash64(shorter, F.lit("first"), F.substring(line, F.lit(1), half)),
            F.xxhash64(shorter, F.lit("last"), F.substring(line, half - shorter, shorter - half)),
        ]
    return F.array(*keys)


def pieces(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def piece_keys(parts: Column) -> Column:
    return F.transform(parts, lambda part, n: F.xxhash64(n, part))


def combined(keys: Column) -> Column:
    return F.aggregate(keys, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def line_key(line: Column) -> Column:
    """Hash of a line, combined from the hashes of its numbered pieces."""
    return combined(piece_keys(pieces(line)))


def deletion_variants(line: Column) -> Column:
    """``(key, position)`` of every text that deleting one character of ``line`` gives.

    The key equals ``line_key`` of that text.  A deletion changes its own piece and shifts
    the pieces after it by one character.  The pieces before and after are combined once for
    all deletions in a piece, so a variant costs one piece, however long the line is.
    """

    def of_piece(n: Column, h: Column) -> Column:
        others = combined(F.concat(F.slice(h["whole"], F.lit(1), n), F.slice(h["shifted"], n + 2, F.lit(2**30))))
        own = F.concat(F.get(h["texts"], n), F.coalesce(F.substring(F.get(h["texts"], n + 1), 1, 1), F.lit("")))
        return let(F.struct(others.alias("others"), own.alias("own"), F.length(F.get(h["texts"], n)).alias("size")), lambda p: F.transform(
            F.sequence(F.lit(1), p["size"]),
            lambda i: let(F.concat(F.substring(p["own"], F.lit(1), i - 1), F.substring(p["own"], i + 1, F.lit(PIECE))), lambda rest: F.struct(
                F.when(rest == "", p["others"]).otherwise(p["others"].bitwiseXOR(F.xxhash64(n, rest))).alias("key"),
                (n * PIECE + i).alias("position"),
            )),
        ))

    shifted = piece_keys(pieces(F.substring(line, 2, 2**31 - 1)))
    return let(pieces(line), lambda texts: let(
        F.struct(texts.alias("texts"), piece_keys(texts).alias("whole"), shifted.alias("shifted")),
        lambda h: F.flatten(F.transform(F.sequence(F.lit(0), F.size(h["texts"]) - 1), lambda n: of_piece(n, h)))))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one replaced, inserted or missing character tells two different texts apart.

    Compares what follows the first difference, in time that grows with the length and not its square.
    """
    difference = lambda x, y: F.array_position(F.zip_with(x, y, lambda i, j: i.eqNullSafe(j)), False).cast("int")
    letters = lambda part: F.regexp_extract_all(F.coalesce(part, F.lit("")), F.lit("(?s)."), F.lit(0))
    rest = lambda text, start: F.substring(text, start, F.lit(2**31 - 1))

    def first_difference(texts: Column) -> Column:
        piece = difference(texts["a"], texts["b"])
        return let(piece, lambda n: (n - 1) * PIECE + difference(letters(F.get(texts["a"], n - 1)), letters(F.get(texts["b"], n - 1))))

    return let(let(F.struct(pieces(a).alias("a"), pieces(b).alias("b")), first_difference), lambda at: (
        (rest(a, at + 1) == rest(b, at + 1)) | (rest(a, at) == rest(b, at + 1)) | (rest(a, at + 1) == rest(b, at))))


def document_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """``document``, ``line_no`` (from 0) and ``line`` of every line of at least ``min_chars`` characters."""
    own = documents.select(F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_key")).alias("document"), F.col("text"))
    lines = own.select("document", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.length("line") >= min_chars)


def near_partners(lines: DataFrame, spark: SparkSession) -> DataFrame:
    """``place`` and the earliest ``partner`` within one edit before it, for distinct ``line`` texts."""
    emitted = lines.select("place", F.explode(F.concat(
        F.array(F.struct(line_key(F.col("line")).alias("key"), F.lit(0).alias("position"))),
        deletion_variants(F.col("line")),
    )).alias("variant")).select("place", "variant.*")
    # Members of a key are distinct texts one insertion away from it, so a window holds few.
    text, spot = Window.partitionBy("key"), Window.partitionBy("key", "position")
    deleted = F.col("position") > 0
    met = emitted.select(
        "place",
        F.when(deleted, F.least(
            F.min("place").over(spot), F.min(F.when(~deleted, F.col("place"))).over(text)
        )).otherwise(F.min(F.when(deleted, F.col("place"))).over(text)).alias("partner"),
    )
    found = stored(met.where("partner < place").groupBy("place").agg(F.min("partner").alias("partner")), spark, "lines")
    both = found.join(lines, "place").join(lines.select(F.col("place").alias("partner"), F.col("line").alias("earlier")), "partner")
    return both.where(one_edit_apart(F.col("line"), F.col("earlier"))).select("place", "partner")


def repeated_lines(documents: DataFrame, spark: SparkSession, min_chars: int = 10) -> DataFrame:
    """One row per line that repeats an earlier one: ``document``, ``line_no``, ``edits`` (0 or 1).

    ``document`` is a struct of the doc_id and a hash of the text.  The order is by doc_id,
    then line; a line goes if an equal line or one within a single character edit stands
    earlier.  Lines shorter than ``min_chars`` stay, as do those of null and empty texts.
    Rows repeated with their doc_id are one document.  An empty table gives no rows.
    """
    hashes = F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), F.col("line")).alias("b"))
    places = stored(
        document_lines(documents, min_chars).select("document", "line_no", hashes.alias("text"), half_keys(F.col("line")).alias("halves")),
        spark, "lines",
    )
    first = stored(
        places.groupBy("text").agg(
            F.min(F.struct("document", "line_no")).alias("place"), F.count(F.lit(1)).alias("copies"), F.first("halves").alias("halves")
        ),
        spark, "lines",
    )
    halves = first.select("place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1").select("half", F.lit(True).alias("met"))
    able = look_up(halves, shared, "half", F.col("place")).where("met").select("place").distinct()
    wanted = able.groupBy("place.document").agg(F.collect_list("place.line_no").alias("numbers"))
    texts = documents.select(F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_key")).alias("document"), F.split("text", "\n").alias("lines"))
    lines = stored(
        texts.join(wanted, "document")
        .select("document", F.explode(F.transform("numbers", lambda n: F.struct(n.alias("line_no"), F.get("lines", n).alias("line")))).alias("at"))
        .select(F.struct("document", "at.line_no").alias("place"), "at.line")
        .dropDuplicates(["place"]),
        spark, "lines",
    )
    near = near_partners(lines, spark).select("place", F.lit(True).alias("near"))
    cut = first.join(near, "place", "left").where("copies > 1 or near").select("text", "place", "near")
    return (
        look_up(places.select("document", "line_no", "text"), cut, "text", F.col("document"))
        .where(F.col("near") | (F.col("place") != F.struct("document", "line_no")))
        .select("document", "line_no", F.when(F.col("place") == F.struct("document", "line_no"), 1).otherwise(0).alias("edits"))
        .distinct()
    )


def removed_lines(documents: DataFrame, spark: SparkSession, min_chars: int = 10) -> DataFrame:
    """``document`` and the numbers of its repeated lines, for documents that have any."""
    repeated = repeated_lines(documents, spark, min_chars)
    return repeated.groupBy("document").agg(
        F.sort_array(F.collect_list("line_no")).alias("removed"), F.sum("edits").alias("near")
    )


def line_report(documents: DataFrame, spark: SparkSession, min_chars: int = 10) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines``, ``n_removed``, ``n_near`` and ``removed_lines`` (numbers from 0)."""
    rows = documents.select(
        F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_key")).alias("document"),
        F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1, F.lit(0)).cast("long").alias("n_lines"),
    )
    return rows.join(removed_lines(documents, spark, min_chars), "document", "left").select(
        "document.doc_id",
        "n_lines",
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
    )


def drop_repeated_lines(documents: DataFrame, spark: SparkSession, min_chars: int = 10) -> DataFrame:
    """``documents`` without their repeated lines; every document and column stays.

    A document whose lines all stand earlier keeps an empty text; a null text stays null.
    """
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_key"))
    removed = removed_lines(documents, spark, min_chars).select(F.col("document").alias("_document"), F.col("removed").alias("_removed"))
    lines = F.split("text", "\n")
    kept = F.array_join(let(F.struct(lines.alias("lines"), F.col("_removed").alias("removed")), lambda d: F.filter(
        d["lines"], lambda _, n: ~F.array_contains(d["removed"], n))), "\n")
    joined = documents.withColumn("_document", key).join(removed, "_document", "left")
    return joined.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept)).select(*documents.columns)
