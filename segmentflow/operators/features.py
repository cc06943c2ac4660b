"""Feature preparation for segmentation: the active-user join, imputation, scaling and
one-hot encoding.

Each stage is fitted with one aggregate that returns a single small row (means,
deviations, modes, category levels) and then applied as plain column expressions, so
scoring needs no shuffle.  The fitted statistics are a value that can be saved beside
the model and reused when scoring.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.functions.text import usable_double

# Columns of the feature extract, in order.
EXTRACT_COLUMNS = ("user_id", "age", "gender", "total_spend", "last_purchase_date", "product_category")
NUMERIC_FEATURES = ("age", "total_spend", "recency")
Z_NAMES = {"age": "age_z", "total_spend": "spend_z", "recency": "recency_z"}
CATEGORICAL_FEATURES = ("gender", "product_category")
DEFAULT_AS_OF = "2026-04-01"


def active_user_features(users: DataFrame, crm: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Active users joined to their CRM records on ``user_id`` (inner; repeated keys multiply).

    Users whose ``is_active`` is null are left out.  Values are passed through unchanged.
    The profile side is filtered and pruned before the join; adaptive execution turns the
    join into a broadcast when the filtered side is small and splits hot keys otherwise.
    ``keep`` names further columns, each of one of the tables.
    """
    own = lambda table: [c for c in keep if c in table.columns]
    active = users.filter(F.col("is_active")).select("user_id", "age", "gender", *own(users))
    purchases = crm.select("user_id", "total_spend", "last_purchase_date", "product_category", *own(crm))
    return active.join(purchases, "user_id", "inner").select(*EXTRACT_COLUMNS, *keep)


def purchase_summary(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer with an order: ``user_id``, ``total_spend``, ``last_purchase_date`` and
    ``product_category``, the product type that most was spent on.

    Amounts that are null or NaN count as absent; what has no amount left is null.  Types
    are compared by their sums in cents, ties going to the smaller name.
    """
    own = orders.join(customers.select(F.col("c_custkey").alias("o_custkey")), "o_custkey", "left_semi")
    spend = own.groupBy("o_custkey").agg(
        F.sum(usable_double("o_totalprice")).alias("total_spend"), F.max("o_orderdate").cast("date").alias("last_purchase_date")
    )
    types = products.where("p_type is not null").select(F.col("p_partkey").alias("l_partkey"), "p_type")
    amount = usable_double("l_extendedprice")
    per_type = (
        items.where(amount.isNotNull()).select("l_orderkey", "l_partkey", amount.alias("amount"))
        .join(types, "l_partkey")
        .join(own.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey"), "l_orderkey")
        .groupBy("o_custkey", "p_type").agg(F.round(F.sum("amount"), 2).alias("amount"))
    )
    favourite = per_type.groupBy("o_custkey").agg(F.min(F.struct((-F.col("amount")).alias("less"), "p_type")).alias("best"))
    return spend.join(favourite, "o_custkey", "left").select(
        F.col("o_custkey").alias("user_id"), "total_spend", "last_purchase_date", F.col("best.p_type").alias("product_category")
    )


def with_recency(df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Add ``recency``: days from the last purchase to ``as_of``."""
    return df.withColumn(
        "recency", F.datediff(F.lit(as_of).cast("date"), F.col("last_purchase_date")).cast("double")
    )


@dataclass
class FeatureStats:
    """Fitted feature statistics: means and population deviations of the imputed numeric
    columns, the most frequent value of each text column, and each text column's levels."""

    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    levels: dict[str, list] = field(default_factory=dict)
    as_of: str = DEFAULT_AS_OF

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = []
        for i, (name, mean) in enumerate(self.means.items()):
            rows.append(("numeric", name, None, mean, self.stds.get(name), i))
        for name, mode in self.modes.items():
            rows.append(("mode", name, mode, None, None, None))
        for name, levels in self.levels.items():
            for i, level in enumerate(levels):
                rows.append(("level", name, level, None, None, i))
        rows.append(("as_of", "as_of", self.as_of, None, None, None))
        return spark.createDataFrame(
            rows, "kind string, name string, text string, mean double, std double, position int"
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "FeatureStats":
        stats = cls()
        levels: dict[str, list] = {}
        for r in df.orderBy("kind", "position", "name").collect():
            if r["kind"] == "numeric":
                stats.means[r["name"]] = r["mean"]
                stats.stds[r["name"]] = r["std"]
            elif r["kind"] == "mode":
                stats.modes[r["name"]] = r["text"]
            elif r["kind"] == "level":
                levels.setdefault(r["name"], []).append(r["text"])
            elif r["kind"] == "as_of":
                stats.as_of = r["text"]
        stats.levels = levels
        return stats


def fit_feature_stats(
    df: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    as_of: str = DEFAULT_AS_OF,
) -> FeatureStats:
    """Fit every statistic with two small aggregates.

    Numbers (one global row): mean of the non-missing (not null, not NaN) values, and
    the population deviation after imputation -- imputed values sit on the mean, so
    that deviation is ``sqrt(var_pop * n_present / n_rows)``.  Text: one grouped count
    per (column, value), partially aggregated, whose rows -- the vocabulary, which the
    encoder needs anyway -- give the sorted levels (a null level is appended) and the
    most frequent value, ties to the smallest.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in numeric:
        v = usable_double(F.col(c).cast("double"))
        aggs += [F.avg(v).alias(f"{c}__mean"), F.var_pop(v).alias(f"{c}__var"), F.count(v).alias(f"{c}__n")]
    row = df.agg(*aggs).first()
    stats = FeatureStats(as_of=as_of)
    total = row["_rows"] or 0
    for c in numeric:
        mean, var, n = row[f"{c}__mean"], row[f"{c}__var"], row[f"{c}__n"]
        stats.means[c] = mean
        stats.stds[c] = math.sqrt(var * n / total) if (var is not None and total) else None
    if categorical:
        cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("level")) for c in categorical])
        counts = (
            df.select(F.inline(cells))
            .filter(F.col("level").isNotNull())
            .groupBy("field", "level")
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        for c in categorical:
            seen = sorted((r["level"], r["n"]) for r in counts if r["field"] == c)
            stats.levels[c] = [level for level, _ in seen] + [None]
            stats.modes[c] = min(seen, key=lambda p: (-p[1], p[0]))[0] if seen else None
    return stats


def impute(df: DataFrame, stats: FeatureStats) -> DataFrame:
    """Missing numbers (null or NaN) become the mean; missing text becomes the mode."""
    out = df
    for c, mean in stats.means.items():
        out = out.withColumn(c, F.coalesce(usable_double(F.col(c).cast("double")), F.lit(mean).cast("double")))
    for c, mode in stats.modes.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(mode).cast("string")))
    return out


def z_score(c: str, stats: FeatureStats) -> Column:
    """(x - mean) / population deviation of the imputed column; 0 when the deviation is 0."""
    mean, std = stats.means.get(c), stats.stds.get(c)
    value = F.coalesce(usable_double(F.col(c).cast("double")), F.lit(mean).cast("double"))
    if not std:
        return F.lit(0.0)
    return (value - F.lit(mean)) / F.lit(std)


def standardize(df: DataFrame, stats: FeatureStats, keep: Sequence[str] = ("user_id",)) -> DataFrame:
    """``keep`` columns plus ``age_z``, ``spend_z`` and ``recency_z``."""
    return df.select(*keep, *[z_score(c, stats).alias(Z_NAMES.get(c, f"{c}_z")) for c in stats.means])


def indicator_columns(stats: FeatureStats, fields: Sequence[str] = CATEGORICAL_FEATURES) -> list[Column]:
    """One 0/1 column per (field, level); the null level matches null null-safely."""
    cols = []
    for f in fields:
        for level in stats.levels.get(f, []):
            cols.append(F.col(f).eqNullSafe(F.lit(level).cast("string")).cast("int"))
    return cols


def one_hot_long(df: DataFrame, stats: FeatureStats, fields: Sequence[str] = CATEGORICAL_FEATURES, keep: Sequence[str] = ("user_id",)) -> DataFrame:
    """One row per (row, field, level) with ``indicator`` 1 for the row's own level.

    Levels come from the fitted statistics, so rows are expanded by a generator in the
    same task -- no join and no shuffle.
    """
    entries = []
    for f in fields:
        for level in stats.levels.get(f, []):
            entries.append(
                F.struct(
                    F.lit(f).alias("field"),
                    F.lit(level).cast("string").alias("level"),
                    F.col(f).eqNullSafe(F.lit(level).cast("string")).cast("int").alias("indicator"),
                )
            )
    return df.select(*keep, F.inline(F.array(*entries)))


def feature_vector(df: DataFrame, stats: FeatureStats, keep: Sequence[str] = ("user_id",)) -> DataFrame:
    """``keep`` plus ``features``: the z-scores followed by the one-hot indicators, as an
    array of doubles.  The key is never a feature."""
    values = [z_score(c, stats) for c in stats.means] + [c.cast("double") for c in indicator_columns(stats)]
    return df.select(*keep, F.array(*values).alias("features"))


def feature_names(stats: FeatureStats) -> list[str]:
    names = [Z_NAMES.get(c, f"{c}_z") for c in stats.means]
    for f in CATEGORICAL_FEATURES:
        names += [f"{f}={level}" for level in stats.levels.get(f, [])]
    return names
