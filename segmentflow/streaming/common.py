"""Stream sources and idempotent per-batch sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stream_parquet(
    spark: SparkSession, folder: str, schema: T.StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet folder read as a stream; files are taken oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def watch_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.csv",
    recursive: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Arrivals of files under ``folder`` as a stream of (path, source_path, modified, size_bytes).

    ``source_path`` is the path as other readers give it in their file metadata.

    Only file metadata is read, never contents; a file overwritten at the same path is
    not seen again, so uploads need unique names.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", pattern)
    reader = reader.option("recursiveFileLookup", recursive)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        "path", F.col("_metadata.file_path").alias("source_path"), F.col("modificationTime").alias("modified"), F.col("length").alias("size_bytes")
    )


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt of the
    same batch, so a replayed batch never duplicates rows."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batches written by :func:`write_batch`; an empty frame if the folder is missing.

    Any other error is raised: a storage failure must not look like an empty table.
    """
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
