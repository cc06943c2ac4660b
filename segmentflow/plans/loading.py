"""Loading jobs: schema detection and inference, evolution, the keyed CSV load, file
routing, upserts, inventory and retention of the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.operators import load as ld
from segmentflow.operators import profiling as pf
from segmentflow.session import new_run_dir
from segmentflow.sources.files import read_csv_records, write_texts
from segmentflow.sources.tables import (
    CRM_RECORDS,
    LANDING_FILES,
    LANDING_RECORDS,
    LANDING_TEXTS,
    USER_PROFILES,
    read_table,
)

AS_OF = "2026-04-01"
# Columns of the target table before any landing file adds its own.
INITIAL_TARGET_COLUMNS = ("id", "user_id", "email", "order_id", "product_category", "price")


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDING_FILES)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDING_RECORDS)


def landing_file_reads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the landing texts as CSV files, read their records back whatever the header,
    and compare each with the parsed landing rows.  Ragged records are also written apart,
    with the reason."""
    out = out or new_run_dir(spark, "landing_file_reads")
    texts = read_table(spark, root, LANDING_TEXTS)
    folder = write_texts(texts, f"{out}/files", "version_id", "content")
    records = read_csv_records(spark, folder, ld.TEXT_COLUMNS, f"{out}/lines")
    named = records.withColumn("version_id", F.regexp_extract("source_path", "/version_id=([^/]+)/", 1))
    named.write.parquet(f"{out}/records")
    read = spark.read.parquet(f"{out}/records")
    read.where("rejected is not null").select("version_id", "line_no", "rejected").write.parquet(f"{out}/rejected")
    return ld.compare_reads(read, texts, _records(spark, root))


def detect_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each landing text column with the dataframe type a full read would detect."""
    return ld.detect_schema(_records(spark, root))


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse type of every header column of every landing CSV file."""
    return ld.infer_column_types(_files(spark, root), _records(spark, root))


def schema_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV file, header columns the initial target lacks and target columns it lacks."""
    return ld.diff_schema(ld.csv_files(_files(spark, root)), INITIAL_TARGET_COLUMNS)


def plan(spark: SparkSession, root: str) -> ld.LoadPlan:
    return ld.plan_loads(_files(spark, root), _records(spark, root))


def evolved_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The loaded table's columns after creating it from the first accepted file and
    adding columns from later ones.  The same steps run as DDL on a catalog table: the
    table is created with a primary-key note on user_id and columns are added without
    defaults."""
    out = out or new_run_dir(spark, "evolved_schema")
    load_plan = plan(spark, root)
    table = "user_data_" + out.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    try:
        ld.apply_schema(spark, load_plan, table, f"{out}/user_data")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # the catalog entry only; the table is external
    return load_plan.schema(spark)


def conform_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV file and column of the final target: values failing the column's type."""
    return plan(spark, root).cast_failures(spark)


def file_routing_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per CSV file: rows, bad key rows, processed or error, and destination.  The
    ledger is written partitioned by status and read back."""
    out = out or new_run_dir(spark, "file_routing_ledger")
    ledger = ld.route_files(plan(spark, root), spark)
    ld.write_ledger(ledger, out)
    return spark.read.parquet(out).select("path", "rows", "bad_key_rows", "status", "destination")


def csv_upsert_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every landing CSV file in arrival order into the table keyed by user_id.

    The schema plan decides acceptance; the accepted files' rows are applied, the new
    table version is written (the previous one stays readable until it commits), and
    the routing ledger is written beside it.
    """
    out = out or new_run_dir(spark, "csv_upsert_load")
    load_plan = plan(spark, root)
    target = ld.apply_loads(spark, _records(spark, root), load_plan)
    path = ld.publish_table(target, f"{out}/user_data", "1")
    ld.write_ledger(ld.route_files(load_plan, spark), f"{out}/ledger")
    load_plan.schema(spark).write.mode("errorifexists").parquet(f"{out}/schema")
    return spark.read.parquet(path)


def conformed_user_data(spark: SparkSession, root: str) -> DataFrame:
    """The loaded keyed table with every column cast to its inferred warehouse type
    (INTEGER, BIGINT, FLOAT, BOOLEAN, DATE; text stays text), ready for a typed sink."""
    load_plan = plan(spark, root)
    target = ld.apply_loads(spark, _records(spark, root), load_plan)
    return ld.conform(target, [(c.name, c.type) for c in load_plan.columns], keep=("source_path", "line_no"))


def upsert_replace(spark: SparkSession, root: str) -> DataFrame:
    """Replace user profile rows with CRM rows of the same user id (delete, then insert
    every batch row)."""
    target = read_table(spark, root, USER_PROFILES)
    batch = (
        read_table(spark, root, CRM_RECORDS)
        .filter(F.col("user_id").isNotNull())
        .select("user_id", "total_spend", "product_category")
    )
    return ld.upsert(target, batch, "user_id")


def header_groups(spark: SparkSession, root: str) -> DataFrame:
    """Landing CSV files grouped by header so each group is read with one schema."""
    return ld.header_groups(ld.csv_files(_files(spark, root)))


def landing_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Current landing objects with bucket, folder, name, size and time."""
    return ld.file_inventory(_files(spark, root))


def retention_plan(spark: SparkSession, root: str) -> DataFrame:
    """Archive and expiry labels for every landing object version."""
    return ld.retention_plan(_files(spark, root), AS_OF)


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and the first five rows of the landing table, for a job log."""
    order = ["source_path", "file_modified", "line_no", "ingested_at"]
    return pf.table_summary(_records(spark, root), order, 5).select(
        "rank", "total", "source_path", "file_modified", "line_no"
    )


def landing_dedup_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the landing rows without repeated deliveries and report what was dropped."""
    out = out or new_run_dir(spark, "landing_dedup_rows")
    records = _records(spark, root)
    pf.dedup_rows(records).write.mode("errorifexists").parquet(out)
    return pf.dedup_report(records)


# --- reference SQL (DuckDB dialect) stating what the jobs above return ------------------

CSV_FILE_HEADERS_SQL = """
SELECT path, list_filter(header, lambda h: NOT list_contains(['id', 'user_id', 'email', 'order_id', 'product_category', 'price'], lower(h))) AS new_columns,
       list_filter(['id', 'user_id', 'email', 'order_id', 'product_category', 'price'],
                   lambda t: NOT list_contains(list_transform(header, lambda h: lower(h)), t)) AS missing_columns
FROM landing_files WHERE is_latest AND starts_with(path, 'landing/csv/')
"""

HEADER_GROUPS_SQL = """
SELECT list_transform(header, lambda h: lower(trim(h))) AS columns, COUNT(*) AS files, SUM(size_bytes) AS bytes,
       MIN(modified) AS first_modified, MAX(modified) AS last_modified
FROM landing_files WHERE is_latest AND starts_with(path, 'landing/csv/')
GROUP BY list_transform(header, lambda h: lower(trim(h)))
"""

LANDING_INVENTORY_SQL = """
SELECT 'store://' || bucket || '/' || path AS uri, bucket, split_part(path, '/', 2) AS folder,
       regexp_extract(path, '([^/]*)$', 1) AS file_name, size_bytes, modified
FROM landing_files WHERE is_latest
"""

RETENTION_LABELS_SQL = """
WITH aged AS (
  SELECT version_id, path,
         CAST(DATE '2026-04-01' - CAST(timezone('UTC', COALESCE(noncurrent_since, modified)) AS DATE) AS INTEGER) AS age_days
  FROM landing_files)
SELECT version_id, path, age_days,
       CASE WHEN age_days >= 730 THEN 'expire' WHEN age_days >= 30 THEN 'archive' ELSE 'standard' END AS action
FROM aged
"""

FIRST_ROWS_SUMMARY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY source_path, file_modified, line_no, ingested_at) AS INTEGER) AS rank,
       (SELECT COUNT(*) FROM landing_records) AS total, source_path, file_modified, line_no
FROM landing_records ORDER BY source_path, file_modified, line_no, ingested_at LIMIT 5
"""

REPEATED_DELIVERIES_SQL = """
SELECT source_path, file_modified, COUNT(*) AS rows, COUNT(DISTINCT line_no) AS distinct_lines,
       COUNT(*) - COUNT(DISTINCT line_no) AS dropped
FROM landing_records GROUP BY source_path, file_modified
"""

PROFILES_REPLACED_BY_CRM_SQL = """
SELECT u.user_id, u.age, u.gender, u.is_active, u.email, u.signup_date, u.updated_at,
       CAST(NULL AS DOUBLE) AS total_spend, CAST(NULL AS VARCHAR) AS product_category
FROM user_profiles u
WHERE u.user_id IS NULL OR u.user_id NOT IN (SELECT user_id FROM crm_records WHERE user_id IS NOT NULL)
UNION ALL
SELECT user_id, NULL, NULL, NULL, NULL, NULL, NULL, total_spend, product_category
FROM crm_records WHERE user_id IS NOT NULL
"""
