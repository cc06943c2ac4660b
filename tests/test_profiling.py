"""Approximate profiles against exact counts, within their stated bounds."""

import os

import numpy as np
from pyspark.sql import functions as F

from segmentflow.functions.text import clean_category, price_value
from segmentflow.operators import profiling as pf


def check_heavy_hitters(df, column, support=0.01):
    total = df.count()
    exact = {r[column]: r["n"] for r in df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r[column]: r["rows"] for r in pf.heavy_hitters(df, column, support=support, counters=1000).collect()}
    for key, n in exact.items():
        if n >= support * total:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.005 * total
        assert abs(est - exact[key]) <= 0.005 * total


def test_heavy_users_in_landing_rows(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        check_heavy_hitters(spark.read.parquet(os.path.join(data_dir, folder, "landing_records.parquet")), "user_id")


def test_heavy_hitters_with_a_third_of_rows_on_one_key(spark):
    # made-up keys: one key with a third of the rows, a few at 1-2%, a long tail
    rng = np.random.default_rng(0)
    keys = ["hot"] * 30000 + [f"warm{i}" for i in range(5) for _ in range(1500)] + [f"t{x}" for x in rng.integers(0, 40000, 52500)]
    df = spark.createDataFrame([(k,) for k in keys], "user_id string").repartition(6)
    check_heavy_hitters(df, "user_id")


def test_distinct_counts_within_five_percent(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.01", "landing_records.parquet"))
    exact = {
        r["day"]: (r["u"], r["e"])
        for r in df.groupBy(pf.utc_date("ingested_at").alias("day"))
        .agg(F.countDistinct(F.trim("user_id")).alias("u"), F.countDistinct(F.lower(F.trim("email"))).alias("e"))
        .collect()
    }
    for r in pf.approx_distinct_daily(df).collect():
        u, e = exact[r["day"]]
        assert abs(r["users"] - u) <= 0.05 * u + 1e-9
        assert abs(r["emails"] - e) <= 0.05 * e + 1e-9


def test_quantile_ranks_within_one_percent(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.01", "landing_records.parquet"))
    prices = df.select(clean_category("product_category").alias("category"), price_value("price").alias("p")).filter(F.col("p").isNotNull()).toPandas()
    for r in pf.approx_price_quantiles(df).collect():
        values = np.sort(prices[prices["category"] == r["category"]]["p"].values)
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_read_the_rows_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        reads.add(1)
        yield from batches

    rows = spark.range(5000).selectExpr("CAST(id % 7 AS STRING) AS user_id").coalesce(1).mapInPandas(counted, "user_id string")
    assert pf.heavy_hitters(rows, "user_id", out=f"{tmp_path}/summaries").count() == 7
    assert reads.value == 1
