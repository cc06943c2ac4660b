"""Profiling jobs over the landing rows: skew, approximate counts and price statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentflow.operators import profiling as pf
from segmentflow.sources.tables import LANDING_RECORDS, read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDING_RECORDS)


def hot_user_report(spark: SparkSession, root: str) -> DataFrame:
    """The twenty user ids with the most landing rows and their share of all rows."""
    return pf.hot_keys(_records(spark, root), "user_id", 20)


def approx_distinct_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users and e-mails per ingestion day."""
    return pf.approx_distinct_daily(_records(spark, root))


def approx_heavy_users(spark: SparkSession, root: str) -> DataFrame:
    """User ids with at least one percent of all landing rows, from one bounded pass."""
    return pf.heavy_hitters(_records(spark, root), "user_id", support=0.01, counters=1000)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quantiles per cleaned category."""
    return pf.approx_price_quantiles(_records(spark, root))


def price_stats_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Exact price statistics per cleaned category."""
    return pf.price_stats(_records(spark, root))


# --- reference SQL (DuckDB dialect) stating what the exact jobs above return ------------

TOP_USERS_BY_ROWS_SQL = """
WITH counts AS (SELECT user_id, COUNT(*) AS rows FROM landing_records WHERE user_id IS NOT NULL GROUP BY user_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id ASC) AS INTEGER) AS rank, user_id, rows FROM counts)
SELECT rank, user_id, rows, rows / (SELECT COUNT(*) FROM landing_records) AS share FROM ranked WHERE rank <= 20
"""

# Category: trimmed, matched case-insensitively to an allowed name, else 'Other'.
_CATEGORY = """CASE lower(trim(product_category))
    WHEN 'electronics' THEN 'Electronics' WHEN 'books' THEN 'Books'
    WHEN 'clothing' THEN 'Clothing' WHEN 'home & kitchen' THEN 'Home & Kitchen' ELSE 'Other' END"""

PRICE_STATS_PER_CATEGORY_SQL = rf"""
WITH p AS (
  SELECT {_CATEGORY} AS category,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) AND TRY_CAST(trim(price) AS DOUBLE) > 0
              THEN TRY_CAST(trim(price) AS DOUBLE) END AS v
  FROM landing_records)
SELECT category, COUNT(*) AS rows, COUNT(v) AS valid, COUNT(*) - COUNT(v) AS invalid,
       round(SUM(v), 2) AS revenue, AVG(v) AS avg_price
FROM p GROUP BY category
"""
