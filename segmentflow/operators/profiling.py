"""Profiles of the customer tables: skew, approximate counts and quantiles, price
statistics, duplicate deliveries, latest profiles, CRM spend and the wide customer row."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentflow.functions.text import clean_category, price_value, usable_double
from segmentflow.functions.time import utc_date
from segmentflow.session import new_run_dir
from segmentflow.sources.files import write_parquet


def table_summary(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with their rank and the table's row count.

    The top rows come from a bounded per-task sort (take-ordered); the count is a scalar
    subquery, so neither needs a global sort or a join.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    first = df.orderBy(*order_by).limit(n)
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    return ranked.select("rank", total.alias("total"), *order_by)


def hot_keys(df: DataFrame, column: str, n: int = 20) -> DataFrame:
    """The ``n`` keys with the most rows (ties by key), with rank and share of all rows."""
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col(column).asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(column).asc())).cast("int")
    )
    return ranked.select("rank", column, "rows", (F.col("rows") / total).alias("share"))


HEAVY_SCHEMA = T.StructType(
    [T.StructField("item", T.StringType()), T.StructField("count", T.LongType()), T.StructField("seen", T.LongType())]
)


def _misra_gries(batches, column: str, counters: int):
    """Per-partition Misra-Gries summary with at most ``counters`` items, fed by whole
    Arrow batches: each batch is counted with pandas, merged, and pruned by subtracting
    the (counters+1)-th largest count.  Emits (item, count, 0) rows and one (null, 0, seen)
    row with the number of rows this partition read."""
    summary = pd.Series(dtype="int64")
    seen = 0
    for pdf in batches:
        seen += len(pdf)
        values = pdf[column].dropna()
        if values.empty:
            continue
        summary = summary.add(values.value_counts(), fill_value=0).astype("int64")
        if len(summary) > counters:
            cut = summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    out = pd.DataFrame({"item": summary.index.astype(str), "count": summary.values.astype("int64"), "seen": 0})
    yield pd.concat([out, pd.DataFrame({"item": [None], "count": [0], "seen": [seen]})], ignore_index=True)


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, counters: int = 1000, out: str | None = None) -> DataFrame:
    """Keys holding at least ``support`` of all rows, found in one bounded-memory pass.

    Each partition keeps a Misra-Gries summary of ``counters`` items; the summaries are written
    once under ``out`` and added per key.  An estimate undercounts by at most ``rows / (counters + 1)``, so keys
    are returned when estimate + that bound reaches the support: every key at the
    support is returned, and none below ``support - 2 / (counters + 1)``.
    Returns (key, estimated rows).
    """
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        lambda it: _misra_gries(it, column, counters), HEAVY_SCHEMA
    )
    out = write_parquet(summaries, out or new_run_dir(df.sparkSession, "heavy_hitters"))
    summaries = df.sparkSession.read.schema(HEAVY_SCHEMA).parquet(out)
    merged = summaries.groupBy("item").agg(F.sum("count").alias("rows"))
    total = summaries.agg(F.sum("seen")).scalar()
    bound = total / F.lit(counters + 1)
    return merged.filter(
        F.col("item").isNotNull() & (F.col("rows") + bound >= total * F.lit(support))
    ).select(F.col("item").alias(column), F.col("rows").cast("bigint"))


def approx_distinct_daily(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users (trimmed) and e-mails (trimmed, lower-cased) per UTC day
    of ingestion; HyperLogLog++ sketches merge across tasks in bounded memory."""
    return df.groupBy(utc_date("ingested_at").alias("day")).agg(
        F.approx_count_distinct(F.trim("user_id"), rsd).alias("users"),
        F.approx_count_distinct(F.lower(F.trim("email")), rsd).alias("emails"),
    )


def approx_price_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of valid prices per cleaned category (rank error
    at most 1/accuracy of n), with the exact count."""
    prices = df.select(clean_category("product_category").alias("category"), price_value("price").alias("p")).filter(
        F.col("p").isNotNull()
    )
    return prices.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("p", [0.5, 0.9, 0.99], accuracy).alias("q"),
    ).select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def price_stats(df: DataFrame) -> DataFrame:
    """Rows, valid and invalid prices, revenue and mean valid price per cleaned category."""
    p = price_value("price")
    return df.groupBy(clean_category("product_category").alias("category")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(p).alias("valid"),
        F.round(F.sum(p), 2).alias("revenue"),
        F.avg(p).alias("avg_price"),
    ).select("category", "rows", "valid", (F.col("rows") - F.col("valid")).alias("invalid"), "revenue", "avg_price")


def dedup_rows(df: DataFrame, key: Sequence[str] = ("source_path", "file_modified", "line_no")) -> DataFrame:
    """Rows with repeated deliveries of the same line removed."""
    return df.dropDuplicates(list(key))


def dedup_report(df: DataFrame) -> DataFrame:
    """Per file version: all rows, distinct lines and rows dropped as repeats."""
    return (
        df.groupBy("source_path", "file_modified")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("line_no").alias("distinct_lines"))
        .withColumn("dropped", F.col("rows") - F.col("distinct_lines"))
    )


def user_latest_profile(users: DataFrame) -> DataFrame:
    """One row per user: latest ``updated_at``, then active, then the larger e-mail with
    nulls last.  A grouped max of one struct, so no user's rows meet in one window."""
    rest = [c for c in users.columns if c not in ("user_id",)]
    order = F.struct(
        F.col("updated_at").alias("_u"),
        F.coalesce(F.col("is_active"), F.lit(False)).alias("_a"),
        F.col("email").isNotNull().alias("_e"),
        F.col("email").alias("_m"),
        *[F.col(c) for c in rest],
    )
    return users.groupBy("user_id").agg(F.max(order).alias("_m")).select(
        "user_id", *[F.col(f"_m.{c}").alias(c) for c in rest]
    ).select(*users.columns)


def crm_spend_per_user(crm: DataFrame, users: DataFrame) -> DataFrame:
    """Per CRM user id: records, spend (null and NaN ignored), last purchase, and whether
    the user exists in the profiles."""
    spend = (
        crm.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(usable_double("total_spend")).alias("total_spend"),
            F.max("last_purchase_date").alias("last_purchase"),
        )
    )
    known = users.select("user_id").distinct().withColumn("known", F.lit(True))
    return spend.join(known, "user_id", "left").select(
        "user_id", "records", "total_spend", "last_purchase", F.coalesce("known", F.lit(False)).alias("known")
    )


def category_spend(base: DataFrame) -> DataFrame:
    """Rows, distinct users and spend per cleaned category of the active-user rows."""
    return base.groupBy(clean_category("product_category").alias("category")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("user_id").alias("users"),
        F.sum(usable_double("total_spend")).alias("spend"),
    )


def landing_rows_per_user(records: DataFrame) -> DataFrame:
    """Landing rows per trimmed user id text (pre-aggregated before any join)."""
    return (
        records.filter(F.col("user_id").isNotNull())
        .groupBy(F.trim("user_id").alias("_uid"))
        .agg(F.count(F.lit(1)).alias("landing_rows"))
    )


def customer_360(latest: DataFrame, spend: DataFrame, landing: DataFrame, matches: DataFrame) -> DataFrame:
    """One wide row per user; every other side is one row per key before it is joined."""
    out = (
        latest.select("user_id", "is_active")
        .join(spend.select("user_id", F.col("total_spend").alias("crm_spend"), F.col("records").alias("crm_records")), "user_id", "left")
        .join(landing, F.col("user_id").cast("string") == F.col("_uid"), "left")
        .join(matches.select("user_id", F.col("status").alias("contact_status")), "user_id", "left")
    )
    return out.select(
        "user_id",
        "is_active",
        "crm_spend",
        F.coalesce("crm_records", F.lit(0)).cast("bigint").alias("crm_records"),
        F.coalesce("landing_rows", F.lit(0)).cast("bigint").alias("landing_rows"),
        "contact_status",
    )

