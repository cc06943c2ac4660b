"""Exact top-k search by inner product with the threshold algorithm.

A block of vectors keeps, for each dimension, its rows in the order of that component.  A
query reads all lists from the end that suits the sign of its own component and scores
every row it meets.  No row still unread can score more than the query does with the last
components read, so the search ends once the k-th best score is above that bound.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentflow.llm.common import stored


def scaled(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component, null if one is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), F.transform(wide, lambda x: F.floor(x * scale).cast("long")))


class SortedLists:
    """The rows of a block, ordered by each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")

    def best(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """``(score, id)`` of the k best rows, ties to the smaller id; leaves out the query's own row."""
        n = len(self.ids)
        unread, scores = np.ones(n, bool), np.zeros(n, np.int64)
        own = np.flatnonzero((self.ids == query_id) & (self.vectors == query).all(axis=1))[:1]
        unread[own] = False
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        met, depth, step = np.empty(0, np.int64), 0, 16
        while depth < n:
            to = min(n, depth + step)
            rows = np.concatenate([self.order[n - to : n - depth, up].ravel(), self.order[depth:to, down].ravel()])
            if not len(up) + len(down):
                rows, to = np.arange(n), n
            fresh = np.unique(rows[unread[rows]])
            unread[fresh] = False
            scores[fresh] = self.vectors[fresh] @ query
            met = np.concatenate([met, fresh])
            edge = np.concatenate([self.vectors[self.order[n - to, up], up], self.vectors[self.order[to - 1, down], down]])
            bound = int(edge @ np.concatenate([query[up], query[down]]))
            if len(met) >= k and np.partition(scores[met], len(met) - k)[len(met) - k] > bound:
                break
            depth, step = to, step * 2
        chosen = met[np.lexsort((self.ids[met], -scores[met]))[:k]]
        return [(int(scores[i]), int(self.ids[i])) for i in chosen]


def top_k(vectors: DataFrame, queries: DataFrame, spark: SparkSession, k: int = 10, block: int = 8192, query_block: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best rows.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; components count as
    ``floor(1024 * x)``.  A query that is itself a row of ``vectors`` is not its own answer.
    Vectors that are null or hold a null or non-finite component take no part, and vectors
    of different lengths are not compared.  Ties go to the smaller id; fewer than k rows
    are all returned.  Queries and vectors meet in blocks of bounded size.
    """
    def blocks(table: DataFrame, size: int) -> DataFrame:
        own = stored(table.select("vec_id", scaled(F.col("embedding")).alias("v")).where("v is not null and vec_id is not null"), spark, "vectors")
        parts = max(1, -(-own.count() // size))
        return stored(
            own.groupBy(F.size("v").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"))
            .agg(F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list("v")).alias("values")),
            spark, "vectors",
        )

    ours = blocks(vectors, block).withColumnsRenamed({"part": "block", "ids": "rows", "values": "row_values"})
    asked = blocks(queries, query_block)

    @F.pandas_udf("array<struct<place: int, query_id: bigint, vec_id: bigint, score: bigint>>")
    def search(length: pd.Series, rows: pd.Series, row_values: pd.Series, ids: pd.Series, values: pd.Series) -> pd.Series:
        out = []
        for size, r, rv, q, qv in zip(length, rows, row_values, ids, values):
            lists = SortedLists(np.asarray(r), np.asarray(rv).reshape(-1, size))
            found = enumerate(zip(q, np.asarray(qv).reshape(-1, size)))
            out.append([
                {"place": n, "query_id": int(i), "vec_id": vec_id, "score": score}
                for n, (i, vector) in found for score, vec_id in lists.best(i, vector, k)
            ])
        return pd.Series(out)

    def for_each(blocks: DataFrame, other: DataFrame, own: str) -> DataFrame:
        """``blocks`` once for every number ``own`` of ``other``, so that each pair has a key of its own."""
        return blocks.where("length > 0").join(F.broadcast(other.select("length", own)), "length")  # numbers, not vectors

    pairs = for_each(ours, asked, "part").repartition("length", "block", "part").join(for_each(asked, ours, "block"), ["length", "block", "part"])
    hits = pairs.select("length", "part", F.explode(search("length", "rows", "row_values", "ids", "values")).alias("hit")).select("length", "part", "hit.*")
    best = Window.partitionBy("length", "part", "place").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
