"""Packing of tokenized documents into training sequences of a fixed window.

Documents are cut into full windows and a rest.  The rests are packed by minimum bin
slack: for the longest rest left, a subset-sum over the remaining lengths finds the set
that fills its window closest to capacity.  Only how many pieces there are of each length
matters for that, so the plan is made from at most one count per length, whatever the
number of documents, and each set is used for as many windows as the counts allow.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentflow.llm.common import stored
from segmentflow.llm.words import WordIds, encode_words, kinds

WINDOW = 4096
CACHED_WORDS = 560_000
RANKED_TOGETHER = 100_000
TOGETHER = 500  # texts encoded at once

#: Latin letters or marks alone.
PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[.,;:!?|*#%&$]+")
BLANK, LETTER, MARK, OTHER = range(4)
KINDS = kinds(OTHER, (BLANK, "  \n\n"), (LETTER, "AZazÀÖØöøÿ"), (MARK, "..,,;;::!!??||**##%%&&$$"))


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for those from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + n) for n, b in enumerate(others)}


def word_starts(characters: np.ndarray) -> np.ndarray:
    """Where words start: at blanks, and where letters and marks meet if nothing else stands there up to the next blank."""
    kind = KINDS[characters]
    starts = np.append(True, (kind[1:] == BLANK) & (kind[:-1] != BLANK))
    between = np.cumsum(starts)
    mixed = np.zeros(between[-1] + 1, bool)
    mixed[between[kind == OTHER]] = True
    starts[1:] |= (kind[1:] != kind[:-1]) & (kind[:-1] != BLANK) & ~mixed[between[1:]]
    return starts


class WordEncoder:
    """Token ids of texts; remembers the ids of the words it met.

    Tokens never span white space, nor a letter and a mark, so a text's ids are those of its
    words, and a word is the same with and without a comma after it.  Runs of Latin letters or
    marks go straight to the vocabulary's merges, which saves most of the time of a full
    encoding; all others are encoded in full.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge = self.tokenizer.model.tokenize
        self.letters = {bytes([b]).decode("latin-1"): c for b, c in byte_letters().items()}
        self.packed = [struct.pack("<I", n) for n in range(self.tokenizer.get_vocab_size())]
        self.known = WordIds(self.word, CACHED_WORDS)

    def word(self, word: str) -> bytes:
        """The ids of a word as ``word_starts`` cuts them."""
        word = word.lstrip(" \n")
        if PLAIN.fullmatch(word):
            part = word.lower()
            if not word.isascii():
                part = "".join(map(self.letters.__getitem__, part.encode().decode("latin-1")))
            return b"".join([self.packed[t.id] for t in self.merge(part)])
        return b"".join([self.packed[n] for n in self.tokenizer.encode(word, add_special_tokens=False).ids])

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit little-endian bytes."""
        return [ids.tobytes() for ids in encode_words([text + "\n" for text in texts], word_starts, self.known)]

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]


@functools.cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(tokenizer_file)


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Documents as token ids and ``end_id``, cut into pieces of at most ``window`` ids."""
    schema = "start long, length long, ids_crc32 long, doc_tokens long"
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            for first in range(0, len(batch), TOGETHER):
                rows, part = [], batch[first : first + TOGETHER]
                for doc_id, ids in zip(part["doc_id"], encoder.encode_all([text or "" for text in part["text"]])):
                    ids += end
                    for at in range(0, len(ids), 4 * window):
                        piece = ids[at : at + 4 * window]
                        row = (doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                        rows.append((*row, np.frombuffer(piece, "<u4").astype(np.int32)) if with_ids else row)
                    if len(rows) >= 20_000 or with_ids and len(rows) >= 1000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=names)
        encoder.known.older.clear()  # the worker may go on with tasks that need the memory

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(cut, f"doc_id {id_type}, {schema}" + ", ids array<int>" * with_ids)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How often to take each length so that the sum is as close to ``capacity`` as can be.

    Bit s of ``reach`` says whether some multiset sums to s.  Copies of a length are added
    in batches of 1, 2, 4, ...; the bits before each batch are kept to trace back the choice.
    """
    reach, steps, within = 1, [], (1 << capacity + 1) - 1
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        left, batch = min(counts[length], capacity // length), 1
        while left and not reach >> capacity:
            batch = min(batch, left)
            steps.append((length, batch, reach))
            reach |= (reach << length * batch) & within
            left, batch = left - batch, batch * 2
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, batch, before in reversed(steps):
        if not before >> total & 1:
            total -= length * batch
            taken[length] = taken.get(length, 0) + batch
    return taken


def plan_windows(counts: dict[int, int], window: int = WINDOW) -> list[tuple[dict[int, int], int]]:
    """Sets of lengths, each with the number of windows to fill with it; uses every piece once."""
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        rest = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        chosen = fullest(rest, window - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // used for n, used in chosen.items())
        plan.append((chosen, times))
        for n, used in chosen.items():
            left[n] -= used * times
            if not left[n]:
                del left[n]
    return plan


def placements(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """``(length, first, last, used, sequence, offset)``: where the pieces of a length go, by their rank."""
    rows, sequence, ranked = [], 0, {}
    for chosen, times in plan:
        offset = 0
        for length, used in sorted(chosen.items(), reverse=True):
            first = ranked.get(length, 0)
            ranked[length] = first + used * times
            rows.append((length, first, ranked[length] - 1, used, sequence, offset))
            offset += used * length
        sequence += times
    return rows


def pack(pieces: DataFrame, spark: SparkSession, window: int = WINDOW) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` of 1 to ``window``.

    Pieces of a length are ranked in parts of about ``RANKED_TOGETHER``, so that a length that
    holds most pieces, as full windows do, is never one task; the parts' sizes give each its first rank.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``window`` rows
    plan = spark.createDataFrame(
        placements(plan_windows(counts, window)), "length long, first long, last long, used long, sequence long, at long"
    ).groupBy("length").agg(F.collect_list(F.struct("first", "last", "used", "sequence", "at")).alias("places"))
    parts = spark.createDataFrame([(length, 1 + n // RANKED_TOGETHER) for length, n in counts.items()], "length long, parts long")
    parted = pieces.join(F.broadcast(parts), "length").withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), "parts"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = parted.withColumn("rank", F.row_number().over(own) - 1).join(firsts, ["length", "part"])
    rank = F.col("rank") + F.col("base")
    return (
        ranked.withColumn("rank", rank)
        .join(F.broadcast(plan), "length")  # a row per length, ``window`` at most
        .withColumn("place", F.filter("places", lambda p: (p["first"] <= F.col("rank")) & (F.col("rank") <= p["last"]))[0])
        .withColumn("nth", F.col("rank") - F.col("place.first"))
        .withColumn("sequence_id", F.col("place.sequence") + F.floor(F.col("nth") / F.col("place.used")).cast("long"))
        .withColumn("offset", F.col("place.at") + F.col("nth") % F.col("place.used") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(
    documents: DataFrame, spark: SparkSession, tokenizer_file: str, end_id: int = 2, window: int = WINDOW, with_ids: bool = False
) -> DataFrame:
    """One row per piece of a document and its place in a sequence of at most ``window`` ids.

    ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids_crc32``
    (CRC-32 of the ids as 32-bit little-endian integers), ``doc_tokens``, with ``with_ids``
    also ``ids``, then ``sequence_id`` and ``offset``.  Every document ends with ``end_id``;
    null and empty texts are that id alone.  Repeated rows are packed like any other; no
    documents give no rows.
    """
    pieces = stored(tokenized_pieces(documents, tokenizer_file, end_id, window, with_ids), spark, "packing")
    return pack(pieces, spark, window)
