"""Landing files loaded as they arrive, and bookmarked incremental scans.

Arrivals are file notifications (path, modified, header).  Each micro-batch continues
the file fold of :mod:`segmentflow.operators.load` from the schema and ledger that
earlier batches committed, applies the accepted files' rows to the current target,
and writes ledger, schema and target into folders named by the batch id.  A replayed
batch overwrites its own folders and reads only earlier batches, so every file is
applied exactly once; a file already in the ledger (same path and time) is skipped.

The target is split into key buckets.  A batch rewrites only the buckets its keys fall
in, under its own batch folder, and a small manifest records which batch holds the
current version of each bucket; readers join the manifest to the partitioned folders,
so untouched buckets are neither copied nor scanned.

A batch reads the landing rows once: its file list is broadcast, and the rows of its own
files are written under ``arrived`` for the steps that follow.  The rows to load are kept
under ``incoming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmentflow.operators.load import (
    KEY,
    TEXT_COLUMNS,
    TargetColumn,
    apply_loads,
    collect_profile,
    file_rows,
    fold_files,
    landing_rows,
)
from segmentflow.sources.files import csv_file_cells, records_below_headers, write_parquet
from segmentflow.streaming.common import batch_folder, read_batches, watch_files, write_batch

LEDGER_SCHEMA = (
    "path string, modified timestamp, load_order int, rows bigint, bad_key_rows bigint, status string, "
    "reason string, batch_id bigint"
)
SCHEMA_SCHEMA = "position int, name string, type string, added_by string, batch_id bigint"
MANIFEST_SCHEMA = "bucket int, version bigint, batch_id bigint"
DEFAULT_BUCKETS = 64
# A bucket is written in parts of about this many rows.
ROWS_PER_PART = 250_000
TARGET_SCHEMA_COLUMNS = ["source_path", "line_no", KEY, *[c for c in TEXT_COLUMNS if c != KEY]]
TARGET_SCHEMA = ", ".join(
    ["source_path string", "line_no int"] + [f"{c} string" for c in TARGET_SCHEMA_COLUMNS[2:]] + ["batch_id bigint"]
)


def _state_before(spark: SparkSession, root: str, batch_id: int):
    ledger = read_batches(spark, f"{root}/ledger", LEDGER_SCHEMA).filter(F.col("batch_id") < batch_id)
    schema = read_batches(spark, f"{root}/schema", SCHEMA_SCHEMA).filter(F.col("batch_id") < batch_id)
    last_schema = schema.agg(F.max("batch_id")).first()[0]
    target: dict[str, TargetColumn] = {}
    if last_schema is not None:
        for r in schema.filter(F.col("batch_id") == last_schema).orderBy("position").collect():
            target[r["name"]] = TargetColumn(r["position"], r["name"], r["type"], r["added_by"])
    next_order = (ledger.agg(F.max("load_order")).first()[0] or 0) + 1
    return ledger, target, _manifest(spark, root, batch_id), next_order


def _manifest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """(bucket, version): the batch holding each bucket's current rows, as committed by
    the newest batch before ``before`` (or the newest of all)."""
    manifests = read_batches(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    if before is not None:
        manifests = manifests.filter(F.col("batch_id") < before)
    newest = manifests.agg(F.max("batch_id")).first()[0]
    return manifests.filter(F.col("batch_id") == newest).select("bucket", "version")


def _bucketed_rows(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """Rows of the buckets listed in ``manifest`` at their recorded versions; the join on
    partition columns prunes every other folder."""
    rows = read_batches(spark, f"{root}/target", TARGET_SCHEMA + ", bucket int")
    versions = F.broadcast(manifest.withColumnRenamed("version", "batch_id"))
    return rows.join(versions, ["bucket", "batch_id"], "left_semi")


def key_bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def apply_arrivals(
    spark: SparkSession,
    arrivals: DataFrame,
    records: DataFrame,
    root: str,
    batch_id: int,
    key: str = KEY,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Apply one batch of file arrivals to the table kept under ``root``."""
    ledger, target, manifest, next_order = _state_before(spark, root, batch_id)
    seen = ledger.select("path", "modified")
    new = arrivals.select("path", "modified", "header").dropDuplicates(["path", "modified"]).join(
        seen, ["path", "modified"], "left_anti"
    )
    listing = new.orderBy("modified", "path").collect()
    if not listing:
        return
    rows = file_rows(F.broadcast(new), records).select("source_path", "file_modified", "line_no", *TEXT_COLUMNS)
    write_batch(rows, f"{root}/arrived", batch_id)
    rows = spark.read.schema(rows.schema).parquet(batch_folder(f"{root}/arrived", batch_id))
    profile = collect_profile(rows)
    decisions, target = fold_files(listing, profile, target, key, next_order)
    ledger_rows = [
        (d.path, d.modified, d.order, d.rows, d.bad_key_rows, d.status, d.reason, batch_id) for d in decisions
    ]
    write_batch(spark.createDataFrame(ledger_rows, LEDGER_SCHEMA).drop("batch_id"), f"{root}/ledger", batch_id)
    schema_rows = [(c.position, c.name, c.type, c.added_by, batch_id) for c in target.values()]
    write_batch(spark.createDataFrame(schema_rows, SCHEMA_SCHEMA).drop("batch_id"), f"{root}/schema", batch_id)
    if not any(d.status == "processed" for d in decisions):
        write_batch(manifest, f"{root}/manifest", batch_id)
        return
    incoming = apply_loads(spark, rows, decisions, key).select(*TARGET_SCHEMA_COLUMNS)
    incoming = incoming.withColumn("bucket", key_bucket(key, buckets))
    write_batch(incoming, f"{root}/incoming", batch_id)
    incoming = spark.read.schema(incoming.schema).parquet(batch_folder(f"{root}/incoming", batch_id))
    touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
    current = _bucketed_rows(spark, root, manifest.filter(F.col("bucket").isin(touched))).drop("batch_id")
    replaced = incoming.select(key).distinct()
    table = current.join(replaced, key, "left_anti").select(*TARGET_SCHEMA_COLUMNS, "bucket").unionByName(incoming)
    loaded = ledger.where("status = 'processed'").agg(F.sum("rows")).first()[0] or 0
    parts = 1 + (loaded + sum(d.rows for d in decisions if d.status == "processed")) // (buckets * ROWS_PER_PART)
    part = F.pmod(F.xxhash64("source_path", "line_no"), F.lit(parts))
    table.repartition(buckets * parts, "bucket", part).write.mode("overwrite").partitionBy("bucket").parquet(batch_folder(f"{root}/target", batch_id))
    kept = manifest.filter(~F.col("bucket").isin(touched))
    fresh = spark.createDataFrame([(b, batch_id) for b in touched], "bucket int, version bigint")
    write_batch(kept.unionByName(fresh), f"{root}/manifest", batch_id)


def start_ingest_stream(
    arrivals: DataFrame,
    records: DataFrame,
    root: str,
    checkpoint: str,
    key: str = KEY,
    buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
) -> StreamingQuery:
    """Load each arriving landing file into the keyed table under ``root``."""
    writer = arrivals.writeStream.foreachBatch(
        lambda batch, batch_id: apply_arrivals(batch.sparkSession, batch, records, root, batch_id, key, buckets)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_landing_files(spark: SparkSession, files: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Reads the CSV files listed in ``files`` (``path, source_path, modified``) by the full quoting rules.

    Returns their arrivals (path, modified, header), also of files without any record, and
    their rows in landing-row form.  The records are written below ``out`` first; those with
    more or fewer cells than their header go to ``out/rejected`` with the reason.
    """
    cells = csv_file_cells(spark, [r["path"] for r in files.select("path").distinct().collect()])
    write_parquet(cells, f"{out}/cells", mode="overwrite")
    cells = spark.read.schema(cells.schema).parquet(f"{out}/cells")
    times = files.select("source_path", "modified").groupBy("source_path").agg(F.max("modified").alias("modified"))
    headers = cells.where("record = 1").select("source_path", F.transform("cells", lambda c: F.coalesce(F.trim(c), F.lit(""))).alias("header"))
    arrivals = times.join(headers, "source_path", "left").select(
        F.col("source_path").alias("path"), "modified", F.coalesce("header", F.array().cast("array<string>")).alias("header"))
    records = records_below_headers(cells, TEXT_COLUMNS)
    write_parquet(records.where("rejected is not null").select("source_path", "line_no", "rejected"), f"{out}/rejected", mode="overwrite")
    rows = records.where("rejected is null").drop("rejected").join(times.withColumnRenamed("modified", "file_modified"), "source_path")
    return arrivals, landing_rows(rows)


def start_csv_ingest(
    spark: SparkSession,
    folder: str,
    root: str,
    checkpoint: str,
    pattern: str = "*.csv",
    key: str = KEY,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch ``folder`` for CSV files and load each new file into the table under ``root``.

    The stream carries file metadata only; each micro-batch reads its own files and
    continues the load from the state earlier batches committed.  Records that do not fit
    their header are kept under ``root/read/batch_id=<n>/rejected``.
    """
    files = watch_files(spark, folder, pattern, max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            notes, rows = read_landing_files(batch.sparkSession, batch, batch_folder(f"{root}/read", batch_id))
            apply_arrivals(batch.sparkSession, notes, rows, root, batch_id, key)

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_target(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the loaded table."""
    return _bucketed_rows(spark, root, _manifest(spark, root)).select(*TARGET_SCHEMA_COLUMNS)


def current_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/ledger", LEDGER_SCHEMA)


# --- bookmarked incremental scans ------------------------------------------------------

BOOKMARK_SCHEMA = "path string, modified timestamp, run int"


def read_bookmark(spark: SparkSession, bookmark: str) -> DataFrame:
    return read_batches(spark, bookmark, BOOKMARK_SCHEMA + ", batch_id bigint").drop("batch_id")


def incremental_scan(
    spark: SparkSession, visible_files: DataFrame, records: DataFrame, bookmark: str, run: int
) -> DataFrame:
    """Validate only the files the bookmark has not seen, then commit the bookmark.

    Returns (run, path, rows) for the files read in this run.  The bookmark entry is
    written after the run's result is computed, so a failed run leaves it unchanged and
    the next run sees the same files again.
    """
    seen = read_bookmark(spark, bookmark).select("path", "modified")
    new = visible_files.select("path", "modified").dropDuplicates().join(seen, ["path", "modified"], "left_anti")
    counts = (
        file_rows(new, records)
        .groupBy("source_path", "file_modified")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    result = (
        new.join(counts, (new["path"] == counts["source_path"]) & (new["modified"] == counts["file_modified"]), "left")
        .select(F.lit(run).alias("run"), "path", "modified", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    )
    written = f"{bookmark.rstrip('/')}_runs/run={run}"
    result.write.mode("overwrite").parquet(written)
    result = spark.read.parquet(written)
    write_batch(result.select("path", "modified", "run"), bookmark, run)
    return result.select("run", "path", "rows")
