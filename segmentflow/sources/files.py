"""File sources and sinks: header CSV, Parquet extracts, headerless matrices, JSON lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_csv(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False) -> DataFrame:
    """Header CSV with ',' and '"' (doubled quotes escape), every cell as text.

    Adds ``source_path`` and ``file_modified`` from the file metadata, plus the split
    (``_split``) and a row id taken at the scan (``_row``), which together give the order
    of rows within a file (see :func:`number_lines`).  Files whose headers differ must be
    read per header group (see :func:`read_csv_by_header`): one read assigns cells by
    position.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("recursiveFileLookup", recursive)
    )
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )


def read_headers(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """First line of every CSV file that is not empty, split into column names: ``(source_path, header)``.

    Only the first split of each file holds its header; the smallest row id taken at the
    scan marks the first line within that split.
    """
    lines = (
        spark.read.text(list(paths) if not isinstance(paths, str) else paths)
        .select(
            F.col("_metadata.file_path").alias("source_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            "value",
        )
        .filter((F.col("block_start") == 0) & (F.col("value") != ""))
    )
    first = lines.groupBy("source_path").agg(F.min(F.struct("row_id", "value")).alias("first"))
    return first.select(
        "source_path",
        F.transform(F.split(F.col("first.value"), ","), lambda x: F.trim(F.regexp_replace(x, '"', "")))
        .alias("header"),
    )


def read_csv_by_header(spark: SparkSession, headers: DataFrame) -> DataFrame:
    """Read CSV files grouped by header, align columns by lower-cased name, union by name.

    ``headers`` is :func:`read_headers`' output; only the distinct headers (a few) reach the
    driver, together with the paths of each group.
    """
    groups = (
        headers.groupBy(F.transform("header", F.lower).alias("columns"))
        .agg(F.collect_list("source_path").alias("paths"))
        .collect()
    )
    parts = []
    for group in groups:
        df = scan_csv(spark, group["paths"])
        parts.append(df.toDF(*[c if c.startswith("_") else c.lower() for c in df.columns]))
    if not parts:
        raise ValueError("no CSV files to read")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def csv_record_texts(spark: SparkSession, paths: str | Sequence[str], out: str | None = None) -> DataFrame:
    """The text of every record of CSV files: ``source_path, record, text``, numbered from 1 without empty lines.

    Files are read in ranges by as many tasks as they need.  A line break ends a record if
    the quotes before it in the file are even in number.  Each range counts its quotes and,
    for either case, the records that start in it; sums over the ranges before it then tell
    which case holds and what its first record's number is.

    If ``out`` names a new folder, the numbered lines are written there first.  Then the files
    are read only once, and only the lines of records with line breaks have to be put together.
    """
    lines = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("row"),
        "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"),
        F.col("value").isin("", "\r").alias("empty"),
    )
    within = Window.partitionBy("source_path", "range").orderBy("row")
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    starts = lambda odd: F.when((F.col("odd") == odd) & ~F.col("empty"), 1).otherwise(0)
    marked = lines.withColumn("odd", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).withColumns(
        {"if_even": F.sum(starts(0)).over(within), "if_odd": F.sum(starts(1)).over(within)})

    before = Window.partitionBy("source_path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    ranges = (
        marked.groupBy("source_path", "range").agg(F.sum("quotes").alias("quotes"), F.max("if_even").alias("even"), F.max("if_odd").alias("uneven"))
        .withColumn("begins_odd", sum_before("quotes") % 2)
        .withColumn("records_before", sum_before(F.when(F.col("begins_odd") == 0, F.col("even")).otherwise(F.col("uneven"))))
        .select("source_path", "range", "begins_odd", "records_before")
    )
    own = F.when(F.col("begins_odd") == 0, F.col("if_even")).otherwise(F.col("if_odd"))
    numbered = marked.join(ranges, ["source_path", "range"]).withColumn("record", (F.col("records_before") + own).cast("int"))
    in_record = numbered.where(~F.col("empty") | (F.col("odd") != F.col("begins_odd")))
    trimmed = lambda text: F.regexp_replace(text, r"\r\z", "").alias("text")
    text = F.array_join(F.array_sort(F.collect_list(F.struct("range", "row", "value")))["value"], "\n")
    joined = lambda parts: parts.groupBy("source_path", "record").agg(trimmed(text))
    if out is None:
        return joined(in_record)
    whole = (F.col("odd") == F.col("begins_odd")) & (F.col("quotes") % 2 == 0)
    stored = in_record.select("source_path", "record", "range", "row", "value", whole.alias("whole"))
    stored = spark.read.schema(stored.schema).parquet(write_parquet(stored, out))
    return stored.where("whole").select("source_path", "record", trimmed("value")).unionByName(joined(stored.where("not whole")))


def csv_cells(record: Column) -> Column:
    """The cells of a CSV record as written, without their enclosing quotes; empty ones are null.

    Between quotes every second part lies outside a quoted cell, and only commas there divide
    cells.  They are marked by U+FFFF, which is no character and never part of a text.
    """
    parts = F.transform(F.split(record, '"'), lambda p, n: F.when(n % 2 == 0, F.replace(p, F.lit(","), F.lit("\uffff"))).otherwise(p))
    quoted = lambda c: F.startswith(c, F.lit('"')) & F.endswith(c, F.lit('"')) & (F.length(c) > 1)
    bare = lambda c: F.when(quoted(c), F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c)
    return F.transform(F.split(F.array_join(parts, '"'), "\uffff"), lambda c: F.nullif(bare(c), F.lit("")))


def read_csv_records(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], out: str | None = None) -> DataFrame:
    """Every record below the headers of CSV files, read by the full quoting rules.

    Quoted cells may hold commas, line breaks and doubled quotes.  Returns ``source_path``,
    ``line_no`` (the record's number in its file, the header being 1; empty lines do not
    count), ``columns`` matched to the header in any case, and ``rejected``.  A record with
    more or fewer cells than its header keeps its number but no cells, and ``rejected``
    names the reason.  Files of any size and with any headers are read at once.  ``out`` is a
    new folder for the numbered lines, as in :func:`csv_record_texts`.
    """
    return records_below_headers(csv_file_cells(spark, paths, out), columns)


def csv_file_cells(spark: SparkSession, paths: str | Sequence[str], out: str | None = None) -> DataFrame:
    """The cells of every record of CSV files: ``source_path, record, cells``; record 1 is the header."""
    return csv_record_texts(spark, paths, out).select("source_path", "record", csv_cells(F.col("text")).alias("cells"))


def records_below_headers(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """:func:`read_csv_records` from the cells of the files."""
    headers = records.where("record = 1").select("source_path", F.transform("cells", lambda c: F.lower(F.trim(c))).alias("header"))
    whole = F.size("cells") == F.size("header")
    cell = lambda name: F.when(whole, F.get("cells", F.nullif(F.array_position("header", name), F.lit(0)).cast("int") - 1))
    return records.where("record > 1").join(headers, "source_path").select(
        "source_path",
        F.col("record").alias("line_no"),
        *[cell(c.lower()).alias(c) for c in columns],
        F.when(~whole, F.concat(F.lit("does not have "), F.size("header").cast("string"), F.lit(" cells"))).alias("rejected"),
    )


def number_lines(df: DataFrame, header_lines: int = 1) -> DataFrame:
    """Add ``line_no``: the row's line in its file, counting the header.

    Rows are counted per split in scan order and each split is offset by the row counts
    of the splits before it, so no file is ordered in a single task; only the per-split
    counts meet in one window per file.  Records spanning several lines (``multiLine``)
    count as one line.
    """
    per_split = df.groupBy("source_path", "_split").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("source_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("source_path", "_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("source_path", "_split").orderBy("_row"))
    numbered = df.withColumn("_local", local).join(offsets, ["source_path", "_split"])
    line = (F.col("_offset") + F.col("_local") + header_lines).cast("int")
    return numbered.withColumn("line_no", line).drop("_offset", "_local", "_split", "_row")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> str:
    """Write an extract as Parquet, optionally partitioned so later reads prune folders."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_texts(df: DataFrame, path: str, key: str, text: str) -> str:
    """Write the ``text`` of each row to a file in a folder of its own, ``path/<key>=<value>/``.

    The writer ends every file with a line break, so a text that has one already gives up
    its own.
    """
    body = F.when(F.endswith(text, F.lit("\n")), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(F.col(text))
    df.select(key, body.alias("value")).repartition(key).write.partitionBy(key).text(path)
    return path


def write_matrix(df: DataFrame, columns: Sequence[str] | str, path: str) -> str:
    """Write numeric features as CSV with no header, no key and no index.

    ``columns`` is a list of numeric columns, or the name of one vector or array column.
    """
    if isinstance(columns, str):
        field = df.schema[columns].dataType
        values = vector_to_array(F.col(columns)) if not isinstance(field, T.ArrayType) else F.col(columns)
        width = len(df.select(values.alias("v")).first()["v"])
        df = df.select(*[values[i].alias(f"f{i}") for i in range(width)])
    else:
        df = df.select(*[F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(columns)])
    df.write.mode("errorifexists").option("header", False).csv(path)
    return path


def scan_matrix(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read a headerless numeric CSV by position into ``f0 .. f{width-1}`` doubles.

    Lines that do not hold ``width`` numbers fail the read instead of turning into nulls.
    """
    schema = T.StructType([T.StructField(f"f{i}", T.DoubleType()) for i in range(width)])
    return spark.read.schema(schema).option("header", False).option("mode", "FAILFAST").csv(path)


def write_predictions(df: DataFrame, path: str, key: str = "user_id", label: str = "segment") -> str:
    """Write predictions as JSON lines of key and label."""
    df.select(key, label).write.mode("errorifexists").json(path)
    return path


def file_inventory(spark: SparkSession, root: str, pattern: str = "*", recursive: bool = True) -> DataFrame:
    """List files under ``root`` with size and modification time, without reading contents."""
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", recursive)
        .load(root)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified"))
    )
    return df.withColumn("file_name", F.regexp_extract("path", r"([^/]*)$", 1))


def summarize(df: DataFrame, order_by: Sequence[str], n: int = 5) -> dict:
    """Row count, schema and the first ``n`` rows in ``order_by`` order, for a job log."""
    return {
        "rows": df.count(),
        "schema": df.schema.simpleString(),
        "first": [r.asDict() for r in df.orderBy(*order_by).limit(n).collect()],
    }
