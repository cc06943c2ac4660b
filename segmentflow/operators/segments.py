"""User segmentation: k-means fitting, nearest-centroid scoring and model persistence.

The fit uses MLlib's distributed k-means.  Segments are then renumbered by the
lexicographic order of their centroids so that labels are stable between runs, and a
few Lloyd steps, each one pass with sums per task, make sure every centroid is the mean of
the rows nearest to it.  Scoring needs only the k centroids, which are broadcast as
literals into one projection.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentflow.operators.features import FeatureStats, feature_vector, with_recency

DEFAULT_K = 5
DEFAULT_SEED = 42


def _array_literal(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def squared_distance(features: Column, centroid: Sequence[float]) -> Column:
    diffs = F.zip_with(features, _array_literal(centroid), lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def nearest_centroid(features: Column, centroids: Sequence[Sequence[float]], segments: Sequence[int] | None = None) -> Column:
    """Struct (segment, distance) of the nearest centroid by Euclidean distance; ties go to
    the lower segment.  Centroids are literals, so this is one codegen projection."""
    segments = list(segments) if segments is not None else list(range(len(centroids)))
    candidates = [
        F.struct(squared_distance(features, c).alias("d2"), F.lit(s).alias("segment"))
        for s, c in zip(segments, centroids)
    ]
    best = F.array_min(F.array(*candidates))
    return F.struct(best["segment"].cast("int").alias("segment"), F.sqrt(best["d2"]).alias("distance"))


def assign(df: DataFrame, centroids: Sequence[Sequence[float]], features: str = "features", keep: Sequence[str] = ("user_id",), segments: Sequence[int] | None = None) -> DataFrame:
    """``keep`` plus the nearest ``segment`` and its ``distance``."""
    best = nearest_centroid(F.col(features), centroids, segments)
    return df.select(*keep, best["segment"].alias("segment"), best["distance"].alias("distance"))


def _distances(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The batch's vectors and their squared distances to all centroids, added up in the order of the features."""
    vectors = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    d2 = np.zeros((len(vectors), len(centroids)))
    for i in range(vectors.shape[1]):
        d2 += (vectors[:, i, None] - centroids[:, i]) ** 2
    return vectors, d2


def segment_sums(vectors: DataFrame, centroids: Sequence[Sequence[float]], features: str = "features") -> dict[int, tuple[int, float, list[float]]]:
    """Per segment that has rows: its size, the squared distances to its centroid added up, and its mean vector.

    Each task adds up its own rows, a whole batch at a time; ties go to the lower segment.
    """
    fixed = np.array(centroids, dtype=float)
    width = fixed.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, costs, totals = np.zeros(len(fixed), dtype=np.int64), np.zeros(len(fixed)), np.zeros(fixed.shape)
        for batch in batches:
            if batch.num_rows:
                x, d2 = _distances(batch, fixed)
                nearest = d2.argmin(axis=1)
                for s in np.unique(nearest):
                    own = nearest == s
                    sizes[s] += own.sum()
                    costs[s] += d2[own, s].sum()
                    totals[s] += x[own].sum(axis=0)
        used = np.flatnonzero(sizes)
        columns = [pa.array(used, pa.int32()), pa.array(sizes[used]), pa.array(costs[used]), pa.array(list(totals[used]), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["segment", "size", "cost", "total"])

    parts = vectors.select(features).mapInArrow(add_up, "segment int, size bigint, cost double, total array<double>")
    totals = [F.sum(F.col("total")[i]) for i in range(width)]
    rows = parts.groupBy("segment").agg(F.sum("size").alias("size"), F.sum("cost").alias("cost"), F.array(*totals).alias("total")).collect()
    return {r["segment"]: (r["size"], r["cost"], [t / r["size"] for t in r["total"]]) for r in rows}


@dataclass
class SegmentModel:
    """Centroids numbered 0..k-1 in lexicographic order, with their sizes at fit time."""

    centroids: list[list[float]]
    sizes: list[int]
    iterations: int = 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, int(n), [float(x) for x in c]) for i, (n, c) in enumerate(zip(self.sizes, self.centroids))]
        return spark.createDataFrame(rows, "segment int, size bigint, centroid array<double>")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "SegmentModel":
        rows = df.orderBy("segment").collect()
        return cls([list(r["centroid"]) for r in rows], [r["size"] for r in rows])


def _renumber(centroids: list[list[float]]) -> list[list[float]]:
    return sorted([list(map(float, c)) for c in centroids])


def fit_kmeans(
    vectors: DataFrame,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    features: str = "features",
    max_iter: int = 100,
    polish_steps: int = 1000,
) -> tuple[SegmentModel, KMeansModel]:
    """Fit k-means (squared Euclidean) and return centroids renumbered lexicographically.

    After MLlib's fit, Lloyd steps (assign, then average per segment) run until the
    labels stop changing, so each centroid is the mean of its rows and no row is nearer
    to another centroid.  A fit that has not settled after ``polish_steps`` raises an
    error instead of returning a wrong model.  ``vectors[features]`` is an array of doubles.
    """
    # MLlib keeps uncached input in memory in its own form, which its many passes read fastest.
    estimator = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_vec", predictionCol="_pred")
    mllib_model = estimator.fit(vectors.select(array_to_vector(F.col(features)).alias("_vec")))
    centroids = _renumber([list(c) for c in mllib_model.clusterCenters()])
    sizes: list[int] = []
    data = vectors.select(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        steps = 0
        for steps in range(1, polish_steps + 1):
            means = segment_sums(data, centroids, features)
            new = [means[i][2] if i in means else centroids[i] for i in range(len(centroids))]
            sizes = [means[i][0] if i in means else 0 for i in range(len(centroids))]
            if all(abs(a - b) <= 1e-12 for c0, c1 in zip(centroids, new) for a, b in zip(c0, c1)):
                centroids = new
                break
            centroids = new
        else:
            raise RuntimeError(f"k-means has not settled after {polish_steps} steps")
    finally:
        data.unpersist()
    order = sorted(range(len(centroids)), key=lambda i: centroids[i])
    return SegmentModel([centroids[i] for i in order], [sizes[i] for i in order], steps), mllib_model


def separation(vectors: DataFrame, model: SegmentModel, features: str = "features") -> tuple[float, float]:
    """Cost and mean silhouette of a fitted model, exact and without comparing pairs of rows.

    The mean squared distance from a row to a segment's rows is its squared distance to their
    mean plus their own mean squared distance to it.  So one pass sums up each segment's
    spread, and a second one scores every row against the k segments.  A row's silhouette is
    ``(b - a) / max(a, b)``: ``a`` for the other rows of its own segment, ``b`` for the nearest
    other segment; 0 for a row alone.
    """
    sums = segment_sums(vectors, model.centroids, features)
    total = sum(cost for _, cost, _ in sums.values())
    if len(sums) < 2:
        return total, 0.0
    used = sorted(sums)  # segments with rows; the nearest centroid is always among them
    fixed = np.array([model.centroids[s] for s in used])
    size, cost = (np.array([sums[s][i] for s in used], dtype=float) for i in (0, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, d2 = _distances(batch, fixed)
                own, row = d2.argmin(axis=1), np.arange(len(d2))
                a = (size[own] * d2[row, own] + cost[own]) / np.maximum(size[own] - 1, 1)
                others = d2 + cost / size
                others[row, own] = np.inf
                b = others.min(axis=1)
                scored = (size[own] > 1) & (a != b)
                value = np.divide(b - a, np.maximum(a, b), out=np.zeros(len(d2)), where=scored)
                yield pa.RecordBatch.from_arrays([pa.array([len(d2)]), pa.array([value.sum()])], ["rows", "score"])

    parts = vectors.select(features).mapInArrow(score, "rows bigint, score double")
    return total, parts.agg(F.sum("score") / F.sum("rows")).first()[0]


def compare_segment_counts(vectors: DataFrame, counts: Sequence[int], spark: SparkSession, seed: int = DEFAULT_SEED) -> DataFrame:
    """A fit for each number of segments: ``k``, ``centroids``, ``sizes``, ``cost``, ``silhouette`` and ``chosen``.

    The highest silhouette is chosen, of equal ones the one with the fewest segments.
    """
    rows = []
    for k in counts:
        model, _ = fit_kmeans(vectors, k=k, seed=seed)
        rows.append([k, model.centroids, model.sizes, *separation(vectors, model)])
    best = max(rows, key=lambda r: (r[4], -r[0]))[0] if rows else None
    schema = "k int, centroids array<array<double>>, sizes array<bigint>, cost double, silhouette double, chosen boolean"
    return spark.createDataFrame([(*r, r[0] == best) for r in rows], schema)


# --- persistence ---------------------------------------------------------------------


def save_model(model: SegmentModel, stats: FeatureStats, spark: SparkSession, path: str) -> str:
    """Save the centroids, which are the whole model, and the feature statistics as Parquet tables."""
    root = path.rstrip("/")
    model.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(f"{root}/centroids")
    stats.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(f"{root}/feature_stats")
    return root


def load_model(spark: SparkSession, path: str) -> tuple[SegmentModel, FeatureStats]:
    """Reload a saved model; a missing or unreadable model raises, so scoring never runs
    without one."""
    root = path.rstrip("/")
    model = SegmentModel.from_frame(spark.read.parquet(f"{root}/centroids"))
    stats = FeatureStats.from_frame(spark.read.parquet(f"{root}/feature_stats"))
    if not model.centroids:
        raise ValueError(f"model at {root} has no centroids")
    return model, stats


def score_rows(rows: DataFrame, path: str, keep: Sequence[str] = ("user_id",)) -> DataFrame:
    """Segments of raw feature rows by the model saved at ``path``.

    The features are made with the statistics saved beside the centroids, so a row's result
    depends on nothing but the row and the model.  Returns ``keep``, ``features``,
    ``segment``, its ``centroid`` and the ``distance`` to it.
    """
    model, stats = load_model(rows.sparkSession, path)
    vectors = feature_vector(with_recency(rows, stats.as_of), stats, keep=keep)
    centroids = F.array(*[_array_literal(c) for c in model.centroids])
    labelled = assign(vectors, model.centroids, keep=(*keep, "features"))
    return labelled.select(*keep, "features", "segment", centroids[F.col("segment")].alias("centroid"), "distance")


def daily_segments(assigned: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``day``, ``user_id`` and ``segment`` of every daily run from ``first_day`` to ``last_day``.

    ``assigned`` has ``user_id``, ``segment`` and ``available``, the first day whose run sees
    the row.  A user has the lowest segment of the rows seen so far.
    """
    seen = assigned.groupBy("user_id", F.greatest("available", F.lit(first_day).cast("date")).alias("day")).agg(F.min("segment").alias("segment"))
    so_far = Window.partitionBy("user_id").orderBy("day")
    upto = F.date_sub(F.lead("day").over(so_far), 1)
    last = F.lit(last_day).cast("date")
    runs = seen.where(F.col("day") <= last).select("user_id", "day", F.min("segment").over(so_far).alias("segment"), F.coalesce(upto, last).alias("upto"))
    return runs.select(F.explode(F.sequence("day", "upto")).alias("day"), "user_id", "segment")


def segment_drift(daily: DataFrame, days: DataFrame) -> DataFrame:
    """Per day of ``days``: users with a segment on that day and the day before, how many changed, and their share."""
    before = daily.select(F.date_add("day", 1).alias("day"), "user_id", F.col("segment").alias("before"))
    counts = daily.join(before, ["day", "user_id"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("segment") != F.col("before")).alias("changed")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return days.join(counts, "day", "left").select(
        "day", count("users"), count("changed"), F.try_divide("changed", "users").alias("share")
    )
