"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Two 64-bit fingerprints with at most three differing bits share at least five of their
eight bytes at the same positions.  The fingerprints are therefore looked up in an index
by position and byte; pairs from the index are tallied for shared bytes, those that reach
the guaranteed minimum are kept, and their bit distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.llm.common import UPPER, look_up, stored

SEED = 42
BYTES = 8
LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text as a signed 64-bit integer; 0 without words."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined, total = b" ".join(words), len(words) - width + 1
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, total, 65536):  # bounds the memory that a very long text takes
        upto = min(at + 65536, total)
        spans = zip(starts[at:upto].tolist(), (ends[at + width - 1 : upto + width - 1] - 1).tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of the text's word shingles, repeats included, as a long.

    Words are the runs between white space, A-Z in lower case.  A text of fewer words than
    a shingle is one shingle; null and wordless texts have the fingerprint 0.
    """

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def index_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one of which any two linked fingerprints share in full.

    At most ``max_bits`` positions differ.  Of the equal ones, one half of the
    fingerprint has at least ``ceil((8 - max_bits) / 2)``.
    """
    size = -(-(BYTES - max_bits) // 2)
    return [half for side in (range(4), range(4, 8)) for half in combinations(side, size)]


def spanning_links(ids: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links of every member to the smallest id of its component within one index entry."""
    order = np.argsort(ids)
    ids, prints = ids[order], prints[order].astype("<i8")
    near = np.zeros((len(ids), len(ids)), bool)
    for at in range(0, len(ids), 256):
        apart = prints[at : at + 256, None] ^ prints[None, :]
        shared = (apart.view(np.uint8).reshape(*apart.shape, BYTES) == 0).sum(axis=2)
        row, column = np.nonzero(shared >= BYTES - max_bits)  # the count filter
        close = np.bitwise_count(apart[row, column].view("<u8")) <= max_bits
        near[at + row[close], column[close]] = True
    links, left = [], np.ones(len(ids), bool)
    while left.any():
        first = int(np.argmax(left))
        found = frontier = near[first] & left
        left &= ~found
        while frontier.any():
            frontier = near[frontier].any(axis=0) & left
            left &= ~frontier
            found = found | frontier
        links += [(int(ids[first]), int(x)) for x in ids[found] if x != ids[first]]
    return links


def near_links(nodes: DataFrame, max_bits: int = 3, block: int = 1024) -> DataFrame:
    """Links ``(a, b)``, a < b, that connect what the bit distance connects.

    ``nodes`` has a unique ``id`` and a distinct ``fingerprint`` per row.  An index entry of
    more than ``block`` members is compared in pairs of blocks, each a group of its own, so
    that no task holds an entry whole.  Each group returns fewer links than members.
    """
    masks = [sum(0xFF << 8 * p for p in positions) for positions in index_positions(max_bits)]
    keys = F.array(*[
        F.struct(F.lit(n).alias("list"), F.col("fingerprint").bitwiseAND(F.lit(int(np.uint64(mask).astype(np.int64)))).alias("shared"))
        for n, mask in enumerate(masks)
    ])
    entries = nodes.select("id", "fingerprint", F.explode(keys).alias("entry"))
    sizes = entries.groupBy("entry").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    groups = (
        entries.join(sizes, "entry")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("entry", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("id").alias("ids"), F.collect_list("fingerprint").alias("prints"))
        .where(F.size("ids") > 1)
    )

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def links(ids: pd.Series, prints: pd.Series) -> pd.Series:
        return pd.Series([
            [{"a": a, "b": b} for a, b in spanning_links(np.asarray(i), np.asarray(p), max_bits)]
            for i, p in zip(ids, prints)
        ])

    return groups.select(F.explode(links("ids", "prints")).alias("link")).select("link.*").distinct()


def components(links: DataFrame, spark: SparkSession, job: str = "components") -> DataFrame:
    """``(id, component)`` for every linked id: the smallest id that its links reach.

    Rounds of large-star and small-star contraction: each round points the neighbours of
    an id at the smallest of them, until every id points at its component's smallest.
    """
    edges, before = stored(links.select("a", "b"), spark, job), None

    def star(pairs: DataFrame) -> DataFrame:
        """Points each id's neighbours ``b`` at the smallest id around ``a``."""
        least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        return look_up(pairs, least, "a", F.col("b"), salts=8)

    while (now := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != before and now[0]:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        down = star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = star(down)
        after = small.select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        edges = stored(after.where("a < b").distinct(), spark, job)
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component"))


def near_groups(documents: DataFrame, spark: SparkSession, shingle_words: int, max_bits: int) -> DataFrame:
    """``document``, ``fingerprint`` and ``first``, the group's first document, per row.

    ``document`` is ordered by doc_id, null ones last, then by a hash of the text.  ``first``
    is null for a row that no other row links to.  The nodes of the search are the distinct
    fingerprints, so documents that share a doc_id but not a text stay apart.
    """
    prints = stored(documents.select(document_key().alias("document"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")), spark, "simhash")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("document").alias("first"), F.count(F.lit(1)).alias("rows")), spark, "simhash")
    found = components(near_links(nodes.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits), spark, "simhash")
    own = nodes.join(found.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    groups = own.groupBy("component").agg(F.min("first").alias("first"), F.sum("rows").alias("rows")).where("rows > 1").drop("rows")
    firsts = look_up(own.select("fingerprint", "component"), groups, "component", F.col("fingerprint")).where("first is not null")
    return look_up(prints, firsts.drop("component"), "fingerprint", F.col("document"))


def document_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id"), F.xxhash64("text").alias("text_key"))


def near_duplicates(documents: DataFrame, spark: SparkSession, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` per document.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_bits``
    differing bits, the document's own included.  Equal texts share a fingerprint and are
    one node of the search.  Null, empty and wordless texts have the fingerprint 0 and link
    like any other.  A row whose doc_id is null gets the component of its fingerprint.
    Repeated rows each get a row.  Other columns are ignored; an empty table gives none.
    """
    return near_groups(documents, spark, shingle_words, max_bits).select(
        "document.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("first.doc_id", "document.doc_id").alias("component_id"),
    )


def drop_near_duplicates(documents: DataFrame, spark: SparkSession, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, that of the smallest doc_id.

    Of rows repeated with their doc_id and text one stays.  Documents that share a doc_id
    but not a text are judged apart.
    """
    grouped = near_groups(documents, spark, shingle_words, max_bits).where("first is not null")
    marks = stored(
        grouped.groupBy("document").agg(F.first(F.col("document") == F.col("first")).alias("stays"), F.count(F.lit(1)).alias("rows"))
        .where("rows > 1 or not stays"),
        spark, "simhash",
    ).select(F.col("document").alias("_document"), "stays")
    keyed = documents.withColumn("_document", document_key())
    repeated = keyed.join(marks.where("stays").select("_document"), "_document", "left_semi").dropDuplicates(["_document"])
    single = keyed.join(marks.select("_document"), "_document", "left_anti")
    return single.unionByName(repeated).select(*documents.columns)
