"""Replication jobs over the account change feed."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.functions.time import utc_timestamp
from segmentflow.operators import replica as rp
from segmentflow.session import new_run_dir
from segmentflow.sources.files import write_parquet
from segmentflow.sources.replica import append_table, replicate_tables as load_tables
from segmentflow.sources.tables import ACCOUNT_CHANGES, read_table

POINT_IN_TIME = "2026-03-15T00:00:00"
CRM_SCHEMA = "CRM_PROD"
# Tables of the CRM schema and the stored tables with their rows.
CRM_TABLES = {"CUSTOMERS": "customer", "ORDERS": "orders", "PRODUCTS": "part", "ORDER_ITEMS": "lineitem"}


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ACCOUNT_CHANGES)


def replica_full_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the feed's full-load rows to the replica table and return them."""
    out = out or new_run_dir(spark, "replica_full_load")
    append_table(rp.full_load(_changes(spark, root)), f"{out}/accounts")
    loaded = spark.read.parquet(f"{out}/accounts")
    counts = spark.createDataFrame([("accounts", loaded.count())], "table string, rows bigint")
    counts.write.mode("errorifexists").json(f"{out}/row_counts")
    return loaded


def replicate_tables(spark: SparkSession, root: str, pattern: str = "%", out: str | None = None) -> DataFrame:
    """Copy the CRM tables whose name matches ``pattern`` (% for any text) to the warehouse.

    Tables are staged under schema/table and appended to their targets.  A target that does
    not hold the rows of its source, equally often, raises an error.  Returns each column of
    the targets with its position, the table's rows and the column's nulls."""
    out = out or new_run_dir(spark, "replicate_tables")
    names = [n for n in CRM_TABLES if re.fullmatch(".*".join(map(re.escape, pattern.split("%"))), n)]
    for name in names:
        write_parquet(read_table(spark, root, CRM_TABLES[name]), f"{out}/staged/{CRM_SCHEMA}/{name}")
    load_tables(spark, f"{out}/staged", CRM_SCHEMA, f"{out}/warehouse", names)
    result = spark.createDataFrame([], "table_name string, column_name string, position int, rows bigint, nulls bigint")
    for name in names:
        target = spark.read.parquet(f"{out}/warehouse/{CRM_SCHEMA}/{name}")
        if rp.content_digest(target) != rp.content_digest(read_table(spark, root, CRM_TABLES[name])):
            raise RuntimeError(f"the copy of {name} differs from its source")
        result = result.unionByName(rp.column_nulls(target).select(F.lit(name).alias("table_name"), "*"))
    return result


def replica_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """The current account table after applying the whole feed."""
    return rp.apply_changes(_changes(spark, root))


def replica_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """The account table as of the fixed point in time."""
    return rp.point_in_time(_changes(spark, root), utc_timestamp(POINT_IN_TIME))


def replica_change_stats(spark: SparkSession, root: str) -> DataFrame:
    """Changes and accounts per commit day and operation."""
    return rp.change_stats(_changes(spark, root))


def replica_apply_summary(spark: SparkSession, root: str) -> DataFrame:
    """How the feed changed the table relative to its full load."""
    changes = _changes(spark, root)
    return rp.apply_summary(rp.snapshot_per_key(changes), rp.apply_changes(changes))


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of every replicated account, each with the changes that started and ended it."""
    return rp.version_history(_changes(spark, root))


# --- reference SQL (DuckDB dialect) stating what the jobs above return ------------------

FULL_LOAD_ROWS_SQL = """
SELECT DISTINCT account_id, account_name, email, balance, tier FROM account_changes WHERE op IS NULL
"""

CURRENT_ACCOUNTS_SQL = """
SELECT account_id, account_name, email, balance, tier, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) AS rn FROM account_changes)
WHERE rn = 1 AND op IS DISTINCT FROM 'D'
"""

ACCOUNTS_AT_MID_MONTH_SQL = """
SELECT account_id, account_name, email, balance, tier, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) AS rn FROM account_changes
  WHERE commit_ts <= TIMESTAMPTZ '2026-03-15 00:00:00+00')
WHERE rn = 1 AND op IS DISTINCT FROM 'D'
"""

CHANGES_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', commit_ts) AS DATE) AS day, COALESCE(op, 'FULL') AS op,
       COUNT(*) AS changes, COUNT(DISTINCT account_id) AS accounts
FROM (SELECT DISTINCT * FROM account_changes) GROUP BY 1, 2
"""

FEED_EFFECT_SUMMARY_SQL = f"""
WITH snap AS (
  SELECT account_id, account_name, email, balance, tier FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) AS rn FROM account_changes WHERE op IS NULL)
  WHERE rn = 1),
cur AS ({CURRENT_ACCOUNTS_SQL}),
j AS (
  SELECT s.account_id AS s_id, c.account_id AS c_id,
         (s.account_name IS NOT DISTINCT FROM c.account_name AND s.email IS NOT DISTINCT FROM c.email
          AND s.balance IS NOT DISTINCT FROM c.balance AND s.tier IS NOT DISTINCT FROM c.tier) AS same
  FROM snap s FULL OUTER JOIN cur c ON s.account_id = c.account_id)
SELECT COUNT(s_id) AS snapshot_accounts, COUNT(c_id) AS current_accounts,
       COUNT(*) FILTER (WHERE s_id IS NOT NULL AND c_id IS NULL) AS deleted,
       COUNT(*) FILTER (WHERE c_id IS NOT NULL AND s_id IS NULL) AS added,
       COUNT(*) FILTER (WHERE s_id IS NOT NULL AND c_id IS NOT NULL AND NOT same) AS changed,
       COUNT(*) FILTER (WHERE s_id IS NOT NULL AND c_id IS NOT NULL AND same) AS unchanged
FROM j
"""

ACCOUNT_VERSIONS_SQL = """
WITH states AS (
  SELECT account_id, seq, commit_ts, op IS DISTINCT FROM 'D' AS present,
         CASE WHEN present THEN {'n': account_name, 'e': email, 'b': balance, 't': tier} END AS v
  FROM (SELECT DISTINCT * FROM account_changes)),
turns AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY account_id ORDER BY seq)
  QUALIFY v IS DISTINCT FROM lag(v) OVER w),
ended AS (
  SELECT *, lead(seq) OVER w AS to_seq, lead(commit_ts) OVER w AS valid_to
  FROM turns WINDOW w AS (PARTITION BY account_id ORDER BY seq))
SELECT account_id, seq AS from_seq, to_seq, commit_ts AS valid_from, valid_to,
       v.n AS account_name, v.e AS email, v.b AS balance, v.t AS tier, to_seq IS NULL AS is_current
FROM ended WHERE present
"""
