"""Phrases whose words occur together more often than by chance, per language.

Each phrase keys a stripe: a counter of the words that follow it.  A task fills the stripes of
the texts it reads, and stripes of one phrase are then merged element by element.  A stripe
gives the counts of all phrases one word longer.  A phrase can only be frequent if its parts
are, so longer ones are counted only where all shorter ones passed; which did is told by a bit
map of fixed size, in which a chance match costs a count too many but never loses one.

Stripes hold 64-bit hashes instead of words.  The words come back at the end, for frequent
phrases only.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from segmentflow.llm.common import UPPER, lower_ascii, stored

UNKNOWN = "und"
LONGEST = 5
ENDS = ".,;:!?\n\x0b\x0c\r"
CHUNK_WORDS = 4_000_000
MERGED_PAIRS = 8_000_000
MAP_BITS = 26
MIX = np.uint64(0x9E3779B97F4A7C15)

#: A-Z in lower case, every end of a piece as a full stop, tabs as blanks.
PLAIN = bytes.maketrans((UPPER + ENDS + "\t").encode(), (UPPER.lower() + "." * len(ENDS) + " ").encode())

#: A bundle of stripes: ``phrases`` with the number of their next words, those words, and how often they follow.
STRIPES = pa.schema([
    ("size", pa.int32()), ("bucket", pa.int64()), ("phrases", pa.list_(pa.int64())), ("widths", pa.list_(pa.int32())),
    ("next", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())),
])
COUNTED = pa.schema([("size", pa.int32()), ("phrase", pa.int64()), ("next", pa.int64()), ("hash", pa.int64()), ("a", pa.int64())])


def longer_hash(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that got one more word, from the hashes of both."""
    mixed = (phrases ^ phrases >> np.uint64(29)) * MIX + words
    return mixed ^ mixed >> np.uint64(32)


class WordNumbers(dict):
    """Numbers the words of a language as they come and notes their hashes; 0 is the end of a piece."""

    def __init__(self, lang: str, hashes: list[int]):
        super().__init__({b".": 0})
        self.lang, self.hashes = lang.encode() + b" ", hashes

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.hashes)
        self.hashes.append(xxhash.xxh64_intdigest(self.lang + word, seed=42))
        return number


def word_hash(lang: Column, word: Column) -> Column:
    """The same hash as a column."""
    return F.xxhash64(F.concat(lang, F.lit(" "), word))


def bundle_stripes(numbers: np.ndarray, hashes: np.ndarray, sizes: range, frequent: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Stripes of the phrases of ``sizes`` words in a row of word numbers, as one bundle per bucket.

    ``frequent`` has a bit for every frequent phrase of one word less than the smallest size.
    A phrase's next words are dealt over eight buckets, so that a very common phrase is no hot key.
    """
    starts = np.flatnonzero(numbers)
    ending = np.append(numbers, np.zeros(LONGEST, numbers.dtype))
    phrases = hashes[numbers[starts]]
    for n in range(1, sizes[0] - 1):
        inside = ending[starts + n] > 0
        starts = starts[inside]
        phrases = longer_hash(phrases[inside], hashes[ending[starts + n]])
    slots = phrases >> np.uint64(64 - MAP_BITS)
    known = (frequent[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    starts, phrases = starts[known], phrases[known]
    passed = np.zeros(len(ending) + 1, bool)
    passed[starts] = True
    for size in sizes:
        inside = passed[starts + size - sizes[0] + 1]  # the last words of the longer phrase are frequent, too
        starts, phrases = starts[inside], phrases[inside]
        following = hashes[ending[starts + size - 1]]
        whole = longer_hash(phrases, following)
        _, first, counts = np.unique(whole, return_index=True, return_counts=True)
        phrase, word = phrases[first], following[first]
        bucket = (longer_hash(phrase, word & np.uint64(7)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((phrase, bucket))
        if len(order):
            yield from bundles(size, bucket[order], phrase[order], word[order], counts[order])
        phrases = whole


def bundles(size: int, bucket: np.ndarray, phrase: np.ndarray, word: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of ``STRIPES`` from pairs sorted by bucket and phrase."""
    new_bucket = np.diff(bucket, prepend=-1) != 0
    heads = np.flatnonzero(new_bucket | (np.diff(phrase, prepend=phrase[:1]) != 0))
    rows = np.flatnonzero(new_bucket)
    lists = lambda values, edges, kind: pa.ListArray.from_arrays(pa.array(np.append(edges, len(values)), pa.int32()), pa.array(values, kind))
    row_heads = np.searchsorted(heads, rows)
    table = pa.RecordBatch.from_arrays([
        pa.array(np.full(len(rows), size), pa.int32()), pa.array(bucket[rows]),
        lists(phrase[heads].view(np.int64), row_heads, pa.int64()), lists(np.diff(np.append(heads, len(phrase))), row_heads, pa.int32()),
        lists(word.view(np.int64), rows, pa.int64()), lists(counts, rows, pa.int32()),
    ], schema=STRIPES)
    for begin in range(0, len(rows), 2000):
        yield table.slice(begin, 2000)


def count_texts(batches: Iterator[pa.RecordBatch], sizes: range, frequent, buckets: int) -> Iterator[pa.RecordBatch]:
    """Stripes of the texts of a task, a chunk of words at a time."""
    bits = np.frombuffer(frequent.value, np.uint8)
    numbers, count, hashes, known = [], 0, [0], {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            if lang not in known:
                known[lang] = WordNumbers(lang, hashes)
            tokens = text.as_buffer().to_pybytes().translate(PLAIN).replace(b".", b" . ").split()
            numbers += [np.fromiter(map(known[lang].__getitem__, tokens), np.int32, len(tokens)), np.zeros(1, np.int32)]
            count += len(tokens)
            if count >= CHUNK_WORDS:
                yield from bundle_stripes(np.concatenate(numbers), np.array(hashes, np.uint64), sizes, bits, buckets)
                numbers, count, hashes, known = [], 0, [0], {}
    if count:
        yield from bundle_stripes(np.concatenate(numbers), np.array(hashes, np.uint64), sizes, bits, buckets)


def merge_stripes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Adds up the bundles of each bucket, which follow each other; keeps phrases counted ``least`` times or more."""

    def merge(parts: list[tuple]) -> list[tuple]:
        phrase, word, counts = map(np.concatenate, zip(*parts))
        whole, first, place = np.unique(longer_hash(phrase, word), return_index=True, return_inverse=True)
        return [(phrase[first], word[first], np.bincount(place, counts, len(whole)).astype(np.int64))]

    def finish(key: tuple, parts: list[tuple]) -> pa.RecordBatch:
        ((phrase, word, counts),) = merge(parts)
        kept = counts >= least
        phrase, word = phrase[kept], word[kept]
        columns = [np.full(len(word), key[0], np.int32), phrase.view(np.int64), word.view(np.int64), longer_hash(phrase, word).view(np.int64), counts[kept]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=COUNTED)

    current, parts, held = None, [], 0
    for batch in batches:
        for n, key in enumerate(zip(batch["size"].to_pylist(), batch["bucket"].to_pylist())):
            if key != current and parts:
                yield finish(current, parts)
                parts, held = [], 0
            current = key
            phrases, widths, word, counts = (batch[c][n].values.to_numpy() for c in ("phrases", "widths", "next", "counts"))
            parts.append((np.repeat(phrases.view(np.uint64), widths), word.view(np.uint64), counts))
            held += len(word)
            if held > MERGED_PAIRS:
                parts = merge(parts)
                held = len(parts[0][0]) // 2
    if parts:
        yield finish(current, parts)


def frequent_map(counted: DataFrame, spark: SparkSession):
    """The bit map of the phrases in a table, sent to all executors; 8 MB, however many phrases there are."""
    slot = F.shiftrightunsigned("hash", 64 - MAP_BITS) + 1  # buckets of bits start at 1
    blocks = counted.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = bytearray(2**MAP_BITS // 8)
    for block, found in blocks.toLocalIterator():
        at = (block - 1) * len(found)
        bits[at : at + len(found)] = found
    return spark.sparkContext.broadcast(bytes(bits))


def count_words(texts: DataFrame, spark: SparkSession) -> DataFrame:
    """``lang``, ``word`` and how often it occurs, ``a``."""
    word = F.explode(F.split(lower_ascii(F.col("text")), "[.,;:!?\\x0A-\\x0D \\t]+")).alias("word")
    return stored(texts.select("lang", word).where("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("a")), spark, "phrases")


def count_phrases(texts: DataFrame, spark: SparkSession, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to five words counted ``least`` times or more, and the number of words per language."""
    every = count_words(texts, spark)
    totals = every.groupBy("lang").agg(F.sum("a").alias("n"))
    total = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = max(64, total // 1_000_000)
    words = every.where(F.col("a") >= least).select("lang", F.array("word").alias("words"), "a", word_hash(F.col("lang"), F.col("word")).alias("hash"))

    def merged(sizes: range, shorter: DataFrame) -> DataFrame:
        count = functools.partial(count_texts, sizes=sizes, frequent=frequent_map(shorter, spark), buckets=buckets)
        stripes = texts.mapInArrow(count, from_arrow_schema(STRIPES)).repartition("size", "bucket").sortWithinPartitions("size", "bucket")
        return stored(stripes.mapInArrow(functools.partial(merge_stripes, least=least), from_arrow_schema(COUNTED)), spark, "phrases")

    pairs = merged(range(2, 3), words)
    longer = merged(range(3, LONGEST + 1), pairs)
    last = words.select(F.col("hash").alias("next"), F.col("words").alias("last"))
    levels = [words]
    for size in range(2, LONGEST + 1):
        found = (pairs if size == 2 else longer).where(F.col("size") == size).drop("size")
        begin = levels[-1].select("lang", "words", F.col("hash").alias("phrase"))
        spelled = found.join(begin, "phrase").join(last, "next").withColumn("words", F.concat("words", "last"))
        levels.append(stored(spelled.select("lang", "words", "a", "hash"), spark, "phrases"))
    return functools.reduce(DataFrame.unionByName, levels).drop("hash"), totals


def joined(words: Column) -> Column:
    return F.array_join(words, " ")


def association(a: str, n: str, l: str, r: str) -> Column:
    """``1000 * a * n / (l * r)`` of four columns, rounded down; exact, although the products may pass 64 bits."""
    wide = [f"cast(`{name}` as decimal(19,0))" for name in (a, n, l, r)]
    return F.expr("{} * {} * 1000 div ({} * {})".format(*wide))


def mine_phrases(documents: DataFrame, spark: SparkSession, least: int = 100, top: int = 2000, covered: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how much oftener they occur than their parts suggest.

    Takes ``text`` and ``lang``; a missing lang counts as ``und``, a missing text as empty.
    Pieces end at ``. , ; : ! ?`` and line breaks, words at blanks and tabs; A-Z is lower-cased.
    A phrase has 2 to 5 words and occurs ``a`` times, at least ``least``.  Cut in two parts that
    occur ``l`` and ``r`` times among ``n`` words, it scores ``1000 * a * n / (l * r)``, rounded
    down; the lowest cut counts, of equal ones the first.  Phrases inside a longer one that has
    ``covered`` percent of their count are left out.  Ties in score go by ``a``, then by phrase.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted, totals = count_phrases(texts, spark, least)
    size = F.size("words")
    phrases = counted.where(size > 1)
    inner = F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", F.lit(2), size - 1)))
    longest = phrases.where(size > 2).select("lang", inner.alias("words"), "a").groupBy("lang", "words").agg(F.max("a").alias("inside"))
    free = phrases.join(longest, ["lang", "words"], "left").where(F.coalesce(F.col("inside") * 100 < F.col("a") * covered, F.lit(True)))

    cuts = free.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "*", F.slice("words", F.lit(1), F.col("cut")).alias("head"), F.slice("words", F.col("cut") + 1, size - F.col("cut")).alias("tail"))
    heads = counted.select("lang", F.col("words").alias("head"), F.col("a").alias("l"))
    tails = counted.select("lang", F.col("words").alias("tail"), F.col("a").alias("r"))
    scored = (
        cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(F.broadcast(totals), "lang")  # a row per language
        .withColumn("score", association("a", "n", "l", "r"))
        .groupBy("lang", joined(F.col("words")).alias("phrase"))
        .agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("best.a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", *(F.col(f"best.{c}").cast("long").alias(c) for c in ("a", "l", "r", "n", "score")))
