"""Checks of newly arrived files against all files before them, without reading those again.

An index folder keeps how often each file held each key.  A run reads the files that arrived
since the last one, adds them to the index and looks their keys up in it.  It commits by
writing its last file to ``runs``; what a failed run leaves behind is replaced by the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentflow.streaming.common import batch_folder, read_batches, write_batch

COUNTS_SCHEMA = "key string, file_modified timestamp, source_path string, rows bigint"
RUNS_SCHEMA = "modified_micros bigint, source_path string"
REPEATS_SCHEMA = "source_path string, file_modified timestamp, key string, rows bigint, earlier bigint, first_path string"


def check_new_files(records: DataFrame, column: str, index: str, until: Column | None = None) -> None:
    """Record under ``index`` which values of ``column`` the new files of ``records`` repeat.

    Files arrive in order of (``file_modified``, ``source_path``); those modified before
    ``until`` and after the last run's last file are new.  Values are compared exactly, and
    nulls are one value.  Only the index entries of values in new files reach the shuffle.
    """
    spark = records.sparkSession
    last = read_batches(spark, f"{index}/runs", RUNS_SCHEMA + ", batch_id bigint").orderBy(F.desc("batch_id")).first()
    run = last["batch_id"] + 1 if last else 0
    new = records if until is None else records.where(F.col("file_modified") < until)
    if last:
        read_upto = F.timestamp_micros(F.lit(last["modified_micros"]))
        later = (F.col("file_modified") > read_upto) | (F.col("source_path") > last["source_path"])
        new = new.where((F.col("file_modified") >= read_upto) & later)
    counts = new.groupBy(F.col(column).alias("key"), "file_modified", "source_path").agg(F.count(F.lit(1)).alias("rows"))
    write_batch(counts, f"{index}/keys", run)

    fresh = spark.read.schema(COUNTS_SCHEMA).parquet(batch_folder(f"{index}/keys", run))
    seen = read_batches(spark, f"{index}/keys", COUNTS_SCHEMA + ", batch_id bigint").where(F.col("batch_id") < run)
    write_batch(repeated_keys(fresh, seen), f"{index}/repeats", run)
    newest = fresh.agg(F.max(F.struct(F.unix_micros("file_modified").alias("modified_micros"), "source_path")).alias("file"))
    write_batch(newest.where("file is not null").select("file.*"), f"{index}/runs", run)


def repeated_keys(fresh: DataFrame, seen: DataFrame) -> DataFrame:
    """Keys of each fresh file that occur more than once up to and including that file."""
    wanted = fresh.select(F.col("key").alias("_key")).distinct()
    same = F.col("key").eqNullSafe(F.col("_key"))
    before = seen.join(wanted, same, "left_semi").groupBy(F.col("key").alias("_key")).agg(
        F.sum("rows").alias("_rows"), F.min(F.struct("file_modified", "source_path")).alias("_first")
    )
    order = Window.partitionBy("key").orderBy("file_modified", "source_path")
    within = F.coalesce(F.sum("rows").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = fresh.withColumn("_within", within).withColumn("_path", F.first("source_path").over(order))
    return files.join(before, same, "left").select(
        "source_path",
        "file_modified",
        "key",
        "rows",
        (F.col("_within") + F.coalesce("_rows", F.lit(0))).alias("earlier"),
        F.coalesce("_first.source_path", "_path").alias("first_path"),
    ).where(F.col("rows") + F.col("earlier") > 1)


def repeats_found(spark: SparkSession, index: str, column: str) -> DataFrame:
    """What all runs of :func:`check_new_files` have found, with the key named ``column`` again."""
    return read_batches(spark, f"{index}/repeats", REPEATS_SCHEMA + ", batch_id bigint").drop("batch_id").withColumnRenamed("key", column)
