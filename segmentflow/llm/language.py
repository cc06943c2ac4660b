"""Language of a text from its words, with shorter and shorter character grams for unseen words.

A known word scores the logarithm of its frequency in each language.  An unseen one scores
the mean of its longest character grams that any language knows.  The model is fitted on a
bounded number of labelled documents and keeps all their words and grams.  Each language has
an equal share of the documents, so that a rare one is learned beside common ones.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.llm.common import stored

UNKNOWN = "und"
LONGEST_GRAM = 5
LETTERS = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 20_000


class LanguageModel:
    """Log frequencies of words and grams; one row of ``scores`` for each word, one column per language."""

    def __init__(self, languages: list[str], words: pd.DataFrame, grams: pd.DataFrame):
        self.languages = languages
        self.words, self.scores = self.table(words, 0.1)
        self.grams, self.gram_scores = self.table(grams, 0.5)
        self.known = dict(self.words)

    def table(self, counts: pd.DataFrame, smoothing: float) -> tuple[dict[str, int], np.ndarray]:
        """Rows of a ``(lang, term, n)`` table as ``term -> row`` and its log frequencies.

        Counts are scaled to the same sum in every language; otherwise the smoothing would
        make unseen terms likelier the fewer texts a language has.
        """
        row, terms = pd.factorize(counts["term"].to_numpy(dtype=object), sort=True)  # texts of any length stay as they are
        column = counts["lang"].map({x: i for i, x in enumerate(self.languages)}).to_numpy(dtype=int)
        seen = np.zeros((len(terms), len(self.languages)))
        np.add.at(seen, (row, column), counts["n"].to_numpy(dtype=float))
        total = seen.sum(axis=0)
        largest = total.max(initial=1)
        seen = seen * (largest / np.maximum(total, 1)) + smoothing
        return {str(t): i for i, t in enumerate(terms)}, np.log(seen / (largest + smoothing * len(terms))).astype(np.float32)

    def __getstate__(self) -> tuple:
        """Terms as one text each: hundreds of thousands of small strings cost much more to send."""
        return self.languages, "\n".join(self.words), self.scores[: len(self.words)], "\n".join(self.grams), self.gram_scores

    def __setstate__(self, state: tuple) -> None:
        self.languages, words, self.scores, grams, self.gram_scores = state
        self.words = dict(zip(words.split("\n"), range(len(self.scores))))
        self.grams = dict(zip(grams.split("\n"), range(len(self.gram_scores))))
        self.known = dict(self.words)

    def unseen(self, word: str) -> np.ndarray:
        """The mean of the word's longest known grams."""
        padded = f"<{word}>"
        for size in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            parts = [padded[i : i + size] for i in range(len(padded) - size + 1)]
            if found := [self.grams[g] for g in parts if g in self.grams]:
                return self.gram_scores[found].mean(axis=0)
        return np.zeros(len(self.languages))

    def add(self, word: str) -> int:
        """Row in ``scores`` of a word not met before."""
        at = len(self.known)
        if at >= len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros((CACHED_WORDS, len(self.languages)), np.float32)])
        self.scores[at] = self.unseen(word)
        self.known[word] = at
        return at

    def predict(self, text: str | None) -> tuple[str, float]:
        words = LETTERS.findall((text or "").lower())
        if not self.languages or not any(c.isalpha() for word in words for c in word):  # \w also has numbers such as ½
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for at in range(0, len(words), 100_000):
            if len(self.known) > len(self.words) + CACHED_WORDS:
                self.known = dict(self.words)
            known = self.known
            rows = [known[w] if w in known else self.add(w) for w in words[at : at + 100_000]]
            total += self.scores[rows].sum(axis=0, dtype=np.float64)
        odds = np.exp(total - total.max())
        best = int(np.argmax(odds))
        return self.languages[best], float(odds[best] / odds.sum())


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that no language model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def even_quota(sizes: Sequence[int], total: int) -> int:
    """The most that each language can have of ``total``; what small ones leave goes to the others."""
    left = sorted(sizes, reverse=True)
    while left and left[-1] * len(left) <= total:
        total -= left.pop()
    return max(total // len(left), 1) if left else max(sizes, default=1)


def fit_languages(labelled: DataFrame, max_documents: int = 5_000) -> LanguageModel:
    """Fit on the ``text`` and ``lang`` of about ``max_documents`` rows, chosen by a hash of the doc_id.

    They are shared out evenly among the languages.  Rows without a text or lang teach nothing.
    """
    spark = labelled.sparkSession
    usable = labelled.where("text is not null and lang is not null")
    rows = [tuple(r) for r in usable.groupBy("lang").count().collect()]
    if sum(n for _, n in rows) > max_documents:
        quota = even_quota([n for _, n in rows], max_documents)
        sizes = F.broadcast(spark.createDataFrame(rows, "lang string, documents long"))
        usable = usable.join(sizes, "lang").where(F.pmod(F.xxhash64("doc_id"), F.col("documents")) < quota)
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    counted = usable.select("lang", F.explode(found).alias("term")).groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n"))
    words = stored(counted, spark, "language")
    padded = F.concat(F.lit("<"), "term", F.lit(">"))
    sizes = F.array(*[F.lit(n) for n in range(1, LONGEST_GRAM + 1)])
    of_size = lambda n: F.when(F.length(padded) >= n, F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))), lambda i: F.substring(padded, i, n)))
    grams = (
        words.select("lang", "n", F.explode(F.flatten(F.array_compact(F.transform(sizes, of_size)))).alias("term"))
        .groupBy("lang", "term").agg(F.sum("n").alias("n"))
    )
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    return LanguageModel(languages, words.toArrow().to_pandas(), grams.toArrow().to_pandas())  # as many as the labelled documents hold


def identify_language(documents: DataFrame, model: LanguageModel, spark: SparkSession) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the language's share of the likelihood (0 to 1).

    Null texts and those without letters are ``und`` with score 0, as is every text if the
    model has learned no language.  Only the text decides.
    """
    shared = spark.sparkContext.broadcast(model)

    # Rows come a hundred at a time; a batch of Arrow holds thousands of whole texts.
    @F.udf("lang_pred string, score double", useArrow=False)
    def predict(text: str | None) -> tuple[str, float]:
        return shared.value.predict(text)

    # A deterministic function would run twice where a caller filters on its result.
    return documents.withColumn("_language", predict.asNondeterministic()("text")).select(*documents.columns, "_language.*")
