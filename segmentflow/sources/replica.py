"""Replica sources and warehouse sinks: Parquet replica folders, JDBC queries and appends."""

from __future__ import annotations

import fnmatch
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def scan_replica(spark: SparkSession, root: str, schema: str, table: str) -> DataFrame:
    """Read the replica folder ``root/schema/table`` (Parquet), merging evolved file schemas."""
    return spark.read.option("mergeSchema", True).parquet(f"{root.rstrip('/')}/{schema}/{table}")


def scan_query(
    spark: SparkSession,
    sql: str,
    url: str | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run a query and read its result.

    Without ``url`` the query runs on the session catalog.  With ``url`` it runs in the
    database over JDBC; for large tables pass ``partition_column`` and bounds so that
    the read is split into ``num_partitions`` parallel range queries.
    """
    if url is None:
        return spark.sql(sql)
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("dbtable", f"({sql}) q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    else:
        reader = reader.option("query", sql)
    return reader.load()


def append_table(df: DataFrame, target: str, url: str | None = None, properties: dict | None = None) -> None:
    """Bulk-append rows to a catalog table, a Parquet folder or, with ``url``, a JDBC table."""
    if url is not None:
        df.write.mode("append").jdbc(url, target, properties=properties or {})
    elif "/" in target or ":" in target:
        df.write.mode("append").parquet(target)
    else:
        df.write.mode("append").saveAsTable(target)


def replica_tables(spark: SparkSession, root: str, schema: str, pattern: str = "*") -> list[str]:
    """Names of the table folders under ``root/schema`` matching a glob ``pattern``
    (the listing reads file metadata only)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .load(f"{root.rstrip('/')}/{schema}")
        .select(F.regexp_extract("path", rf"/{schema}/([^/]+)/", 1).alias("table"))
        .distinct()
    )
    return sorted(t["table"] for t in files.collect() if t["table"] and fnmatch.fnmatch(t["table"], pattern))


def replicate_tables(
    spark: SparkSession,
    root: str,
    schema: str,
    target_root: str,
    tables: Sequence[str] | str = "*",
) -> DataFrame:
    """Full-load replica folders into target tables and return (table, rows) per table.

    ``tables`` is a list of names or a glob over the folders of ``schema``.  Rows are
    counted while they are appended, so each table is read once.
    """
    names = replica_tables(spark, root, schema, tables) if isinstance(tables, str) else list(tables)
    counts = []
    for name in names:
        obs = Observation(f"replicate_{schema}_{name}")
        rows = scan_replica(spark, root, schema, name).observe(obs, F.count(F.lit(1)).alias("rows"))
        append_table(rows, f"{target_root.rstrip('/')}/{schema}/{name}")
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "table string, rows bigint")
