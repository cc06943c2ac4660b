"""Document quality by a sparse ensemble of rules over text statistics.

Boosted trees are fitted to labelled documents, and each path from a root to a node gives
a rule: a conjunction of thresholds.  A logistic regression with an L1 penalty then
weighs the rules and leaves most of them out.  What remains is one Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.llm.common import let, stored

SYMBOLS = "*#%$&|<>{}=_~^"


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text that do not depend on its language."""
    t = F.coalesce(text, F.lit(""))
    size = F.octet_length(t)
    share = lambda count, of: count / F.greatest(of, F.lit(1))
    count = lambda mark: size - F.octet_length(F.replace(t, F.lit(mark)))
    words = count(" ") + count("\n") + 1
    lines = F.split(t, "\n")
    distinct = lambda parts: let(parts, lambda p: F.size(F.array_distinct(p)) / F.size(p))
    return {
        "log_bytes": F.log1p(size.cast("double")),
        "bytes_per_word": share(size, words),
        "words_per_line": share(words, count("\n") + 1),
        "words_per_stop": share(words, count(".") + 1),
        "commas_per_word": share(count(","), words),
        "symbols_per_word": share(sum((count(s) for s in SYMBOLS[1:]), count(SYMBOLS[0])), words),
        "digits_per_byte": share(F.regexp_count(t, F.lit("[0-9]")), size),
        "capitals_per_word": share(F.regexp_count(t, F.lit("[A-Z]")), words),
        "distinct_lines": distinct(lines),
        "distinct_words": distinct(F.split(t, " ")),
    }


Rule = tuple[tuple[str, str, float], ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; each rule is a conjunction of ``(statistic, "<=" or ">", threshold)``."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """The probability of the label 1 as an expression over the statistics' columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    conditions = [F.col(name) <= value if sign == "<=" else F.col(name) > value for name, sign, value in rule]
    out = conditions[0]
    for condition in conditions[1:]:
        out = out & condition
    return out


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The conjunctions that lead to each node of the trees in a model's description."""
    found, path = set(), []
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(m[2])], m[3], float(m[4])))]
            found.add(tuple(sorted({condition for _, condition in path})))
        elif line.lstrip().startswith("Tree"):
            path = []
    return found


def fit_rules(labelled: DataFrame, names: list[str], label: str, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fit to a table with the statistics ``names`` and a ``label`` of 0 or 1."""
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    if len(counts) < 2:  # nothing to tell apart
        return RuleEnsemble(math.log(share / (1 - share)), ())
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(labelled.withColumn("label", F.col(label).cast("double")))
    boosted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7).fit(assembled)
    rules = sorted(tree_rules(boosted.toDebugString, names))
    if not rules:  # the statistics do not tell the labels apart
        return RuleEnsemble(math.log(share / (1 - share)), ())
    marks = labelled.select(F.col(label).cast("double").alias("label"), *[holds(r).cast("double").alias(f"r{n}") for n, r in enumerate(rules)])
    vectors = VectorAssembler(inputCols=[f"r{n}" for n in range(len(rules))], outputCol="features").transform(marks)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=200).fit(vectors)
    kept = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients) if w)
    return RuleEnsemble(float(lasso.intercept), kept)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that no quality model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_quality(documents: DataFrame, labels: DataFrame, spark: SparkSession, max_labelled: int = 50_000, threshold: float = 0.3) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Learns from ``labels`` (``doc_id``, ``quality`` of 0 or 1) without the held-out ones, on
    about ``max_labelled`` rows chosen by a hash of the doc_id.  Only the text decides a
    score; null texts count as empty.  Without two different labels, or if no statistic tells
    them apart, every document gets the labels' share of ones.  Repeated documents each get a row.
    """
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    rows = stored(documents.select("doc_id", *[c.alias(n) for n, c in statistics.items()]), spark, "quality")
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    total = usable.count()
    if total > max_labelled:
        usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < max_labelled)
    ensemble = fit_rules(stored(rows.join(usable, "doc_id"), spark, "quality"), names, "quality")
    score = ensemble.score()
    return rows.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))
