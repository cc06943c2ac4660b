"""Schema inference and evolution, keyed upserts and file routing for landing CSV data.

The expensive part, reading every value, is one grouped aggregate: the *file profile*,
with one row per (file, column) counting the values that fail each warehouse type.
Whether a file is accepted depends on the columns and types that earlier accepted
files fixed.  Since columns are only added, never retyped, the batch planner decides
that column by column with a few distributed queries over the profile; only the target
schema reaches the Spark driver.  Small micro-batches of a stream fold their few files
in order on the driver instead (:func:`fold_files`).  Applying the accepted files is a
distributed job: per key, the rows of the last accepted file that holds the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.functions.text import blank
from segmentflow.functions.time import utc_date
from segmentflow.session import new_run_dir
from segmentflow.functions.values import (
    FAILURE_COUNTERS,
    FLOAT_PATTERN,
    INT_PATTERN,
    VARCHAR_256,
    failure_counters,
    failures_for,
    fits_bigint,
    fits_bool,
    fits_date,
    fits_float,
    fits_int,
    present,
    spark_type,
    type_from_counters,
    type_from_profile,
)

# The text columns of landing rows, in file order.
TEXT_COLUMNS = ("id", "user_id", "email", "order_id", "product_category", "price", "quantity", "coupon_code", "comment")
CSV_PREFIX = "landing/csv/"
KEY = "user_id"


# --- files -----------------------------------------------------------------------------


def csv_files(files: DataFrame, prefix: str = CSV_PREFIX) -> DataFrame:
    """Current versions of the objects under the landing CSV folder."""
    return files.filter(F.col("is_latest") & F.col("path").startswith(prefix))


def file_rows(files: DataFrame, records: DataFrame) -> DataFrame:
    """Landing rows of the given file versions (same path and modification time)."""
    keys = files.select(F.col("path").alias("source_path"), F.col("modified").alias("file_modified"))
    return records.join(keys, ["source_path", "file_modified"], "left_semi")


def landing_rows(rows: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Rows read from CSV files in landing-row form: id columns, then every text column
    (null where the file had no such column)."""
    present = set(rows.columns)
    cells = [F.col(c).cast("string") if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    return rows.select("source_path", "file_modified", "line_no", *cells)


def file_inventory(files: DataFrame) -> DataFrame:
    """Current objects with URI, bucket, folder, file name, size and time."""
    return files.filter(F.col("is_latest")).select(
        F.concat(F.lit("store://"), "bucket", F.lit("/"), "path").alias("uri"),
        "bucket",
        F.split("path", "/").getItem(1).alias("folder"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        "size_bytes",
        "modified",
    )


def retention_plan(files: DataFrame, as_of: str, archive_days: int = 30, expire_days: int = 730) -> DataFrame:
    """Label every object version by age: 'expire', 'archive' or 'standard'.

    A superseded version ages from when it became noncurrent, the latest from its
    modification.  Bounds are inclusive.  Nothing is deleted.
    """
    age = F.datediff(F.lit(as_of).cast("date"), utc_date(F.coalesce("noncurrent_since", "modified")))
    return files.select(
        "version_id",
        "path",
        age.cast("int").alias("age_days"),
    ).withColumn(
        "action",
        F.when(F.col("age_days") >= expire_days, "expire")
        .when(F.col("age_days") >= archive_days, "archive")
        .otherwise("standard"),
    )


def header_signature(header: str | Column = "header") -> Column:
    return F.transform(header, lambda x: F.lower(F.trim(x)))


def header_groups(files: DataFrame) -> DataFrame:
    """Files grouped by header signature (names trimmed and lower-cased, in order), so
    each group can be read with one schema."""
    return files.groupBy(header_signature().alias("columns")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.min("modified").alias("first_modified"),
        F.max("modified").alias("last_modified"),
    )


def diff_schema(files: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """Per file: header columns the target lacks (header order) and target columns the
    header lacks (target order), compared case-insensitively."""
    target = F.array(*[F.lit(c.lower()) for c in target_columns])
    return files.select(
        "path",
        F.filter("header", lambda h: ~F.array_contains(target, F.lower(h))).alias("new_columns"),
        F.filter(target, lambda t: ~F.exists("header", lambda h: F.lower(h) == t)).alias("missing_columns"),
    )


# --- type profiles -------------------------------------------------------------------


def long_cells(rows: DataFrame, ids: Sequence[str], columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """One row per (row, column): ``col_name`` (lower case) and its text ``cell``.

    Written as a generator (``inline``) rather than ``unpivot``: Spark 4.1 cannot compile
    the generated code for an unpivot followed by the profile's shared subexpressions.
    """
    present_cols = [c for c in columns if c in rows.columns]
    cells = F.array(
        *[F.struct(F.lit(c.lower()).alias("col_name"), F.col(c).cast("string").alias("cell")) for c in present_cols]
    )
    return rows.select(*ids, F.inline(cells))


def file_profile(rows: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Per (source_path, file_modified, col_name): row count, blank count and, over present
    values, how many fail each type, plus the longest value.  Partial aggregation keeps
    the shuffle to one small row per file, column and task."""
    cells = long_cells(rows, ["source_path", "file_modified"], columns)
    return cells.groupBy("source_path", "file_modified", "col_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(blank("cell")).alias("n_blank"),
        *failure_counters(F.col("cell")),
    )


def infer_column_types(files: DataFrame, records: DataFrame) -> DataFrame:
    """Warehouse type of every header column of every CSV file, from all its values."""
    csv = csv_files(files)
    profile = file_profile(file_rows(csv, records))
    headers = csv.select("path", "modified", F.posexplode("header").alias("pos", "column"))
    joined = headers.join(
        profile,
        (headers["path"] == profile["source_path"])
        & (headers["modified"] == profile["file_modified"])
        & (F.lower(headers["column"]) == profile["col_name"]),
        "left",
    )
    return joined.select(headers["path"], headers["column"], type_from_counters().alias("type"))


def _is_number(text: Column) -> Column:
    special = F.lower(text).isin("nan", "+nan", "-nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")
    return text.rlike(FLOAT_PATTERN) | special


def detect_schema(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """The dataframe type a full read of each text column would detect.

    'int64' when every value is present and an integer; 'float64' when every present
    value is a number (an all-null column too); 'bool' when every value is present and
    'True' or 'False'; else 'object'.  Empty text counts as null.  One pass.
    """
    structs = []
    for c in columns:
        value = F.when(F.col(c) != "", F.col(c))
        text = F.trim(value)
        nulls = F.count_if(value.isNull())
        non_int = F.count_if(value.isNotNull() & ~(text.rlike(INT_PATTERN) & fits_bigint(value)))
        non_num = F.count_if(value.isNotNull() & ~_is_number(text))
        non_bool = F.count_if(value.isNotNull() & ~value.isin("True", "False"))
        total = F.count(F.lit(1))
        detected = (
            F.when((nulls == 0) & (non_int == 0) & (total > 0), "int64")
            .when(non_num == 0, "float64")
            .when((nulls == 0) & (non_bool == 0) & (total > 0), "bool")
            .otherwise("object")
        )
        structs.append(F.struct(F.lit(c).alias("name"), detected.alias("detected"), nulls.alias("nulls")))
    return df.agg(F.array(*structs).alias("cols")).select(F.inline("cols"))


def value_fits(value: Column, type_name: str) -> Column:
    """Whether a present text value is valid for a warehouse type."""
    checks = {
        "INTEGER": fits_int,
        "BIGINT": fits_bigint,
        "FLOAT": fits_float,
        "BOOLEAN": fits_bool,
        "DATE": fits_date,
    }
    if type_name in checks:
        return checks[type_name](value)
    if type_name.startswith("VARCHAR("):
        return F.char_length(value) <= int(type_name[len("VARCHAR(") : -1])
    return F.lit(True)


def conform(df: DataFrame, target: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Shape text rows like the target: ``keep`` columns, then the target's columns by
    name (case-insensitive), cast with ``try_cast`` to the target's types; absent
    columns become typed nulls."""
    by_lower = {c.lower(): c for c in df.columns}
    out = [F.col(c) for c in keep]
    for name, type_name in target:
        src = by_lower.get(name.lower())
        stype = spark_type(type_name)
        if src is None:
            out.append(F.lit(None).cast(stype).alias(name))
        else:
            value = F.when(present(F.col(src)), F.trim(F.col(src)) if stype != "string" else F.col(src))
            out.append(value.try_cast(stype).alias(name) if stype != "string" else value.alias(name))
    return df.select(*out)


def cast_failure_counts(df: DataFrame, target: Sequence[tuple[str, str]]) -> DataFrame:
    """Per target column present in ``df``: present values that fail the column's type."""
    by_lower = {c.lower(): c for c in df.columns}
    structs = []
    for name, type_name in target:
        src = by_lower.get(name.lower())
        if src is None:
            continue
        value = F.col(src)
        structs.append(
            F.struct(
                F.lit(name).alias("column"),
                F.count_if(present(value) & ~value_fits(value, type_name)).alias("failures"),
            )
        )
    return df.agg(F.array(*structs).alias("c")).select(F.inline("c"))


# --- upsert ----------------------------------------------------------------------------


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Replace whole rows: drop target rows whose key occurs in the batch, add every batch row.

    Batch repeats are kept; null keys never match (an anti-join, never ``NOT IN``).
    Columns align by name: target columns first, then new batch columns; columns missing
    on one side are null.  Replaying the same batch gives the same table.
    """
    keys = batch.select(key).filter(F.col(key).isNotNull()).distinct()
    kept = target.join(keys, on=key, how="left_anti")
    kept = kept.select(*target.columns)
    return kept.unionByName(batch, allowMissingColumns=True)


# --- the file fold -------------------------------------------------------------------


@dataclass
class FileDecision:
    path: str
    modified: object
    header: list[str]
    order: int
    rows: int = 0
    bad_key_rows: int = 0
    status: str = "processed"
    reason: str | None = None


@dataclass
class TargetColumn:
    position: int
    name: str
    type: str
    added_by: str


LEDGER_SCHEMA = "path string, modified timestamp, rows bigint, bad_key_rows bigint, status string, reason string"


@dataclass
class LoadPlan:
    """The target schema the loads leave behind, and per file whether it loads.

    ``columns`` is small (one entry per target column).  ``decisions`` (one row per file)
    and ``file_columns`` (one row per file and header column, with its value profile) stay
    distributed.
    """

    columns: list[TargetColumn] = field(default_factory=list)
    decisions: DataFrame | None = None
    file_columns: DataFrame | None = None

    def column_types(self) -> dict[str, str]:
        return {c.name: c.type for c in self.columns}

    def ledger(self, spark: SparkSession) -> DataFrame:
        return self.decisions

    def accepted(self) -> DataFrame:
        return self.decisions.filter(F.col("status") == "processed").select("path", "modified")

    def schema(self, spark: SparkSession) -> DataFrame:
        rows = [(c.position, c.name, c.type, c.added_by) for c in self.columns]
        return spark.createDataFrame(rows, "position int, name string, type string, added_by string")

    def cast_failures(self, spark: SparkSession) -> DataFrame:
        """Per file and header column present in the final target: values failing its type."""
        types = spark.createDataFrame([(c.name, c.type) for c in self.columns], "lc string, _t string")
        joined = self.file_columns.join(F.broadcast(types), "lc")
        return joined.select("path", "column", failure_count(F.col("_t")).alias("failures")).filter(
            F.col("failures") > 0
        )


def _counter(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def failure_count(type_col: Column) -> Column:
    """How many profiled values of a (file, column) do not fit the type in ``type_col``."""
    expr = None
    for type_name, counter in FAILURE_COUNTERS.items():
        cond = type_col == type_name
        expr = F.when(cond, _counter(counter)) if expr is None else expr.when(cond, _counter(counter))
    return expr.otherwise(F.lit(0)).cast("bigint")


def _order_key(modified: Column, path: Column) -> Column:
    return F.struct(F.unix_micros(modified).alias("m"), path.alias("p"))


def fold_files(
    listing: Sequence,
    profile: dict,
    target: dict[str, TargetColumn] | None = None,
    key: str = KEY,
    first_order: int = 1,
) -> tuple[list[FileDecision], dict[str, TargetColumn]]:
    """Decide, file by file in the given order, whether each file loads, and grow the
    target schema.  ``listing`` holds (path, modified, header) in load order; ``target``
    is the schema left by earlier loads, if any."""
    target = dict(target or {})
    decisions = []
    for order, f in enumerate(listing, start=first_order):
        path, modified, header = f["path"], f["modified"], list(f["header"] or [])
        decision = FileDecision(path, modified, header, order)
        stats = {c: profile[(path, modified, c)] for c in TEXT_COLUMNS if (path, modified, c) in profile}
        any_stats = next(iter(stats.values()), None)
        decision.rows = int(any_stats["n_rows"]) if any_stats else 0
        key_stats = stats.get(key.lower())
        decision.bad_key_rows = int(key_stats["n_blank"]) if key_stats else decision.rows
        if decision.bad_key_rows > 0:
            decision.status, decision.reason = "error", "null or blank key"
        else:
            for column in header:
                lc = column.lower()
                if lc in target and failures_for(stats.get(lc, {}), target[lc].type) > 0:
                    decision.status = "error"
                    decision.reason = f"values of {lc} do not fit {target[lc].type}"
                    break
        if decision.status == "processed":
            for column in header:
                lc = column.lower()
                if lc not in target:
                    column_stats = stats.get(lc)
                    type_name = type_from_profile(column_stats) if column_stats else VARCHAR_256
                    target[lc] = TargetColumn(len(target) + 1, lc, type_name, path)
        decisions.append(decision)
    return decisions, target


def collect_profile(rows: DataFrame) -> dict:
    """The file profile of ``rows`` as a dict keyed by (path, modified, column)."""
    return {
        (r["source_path"], r["file_modified"], r["col_name"]): r.asDict() for r in file_profile(rows).collect()
    }


def file_columns(files: DataFrame, profile: DataFrame, key: str = KEY) -> DataFrame:
    """One row per (file, header column): the column as written, its lower-case name and
    header position, its value profile and inferred type, and the file's row and bad-key
    counts.  Header-only files keep their columns (with no values)."""
    cols = files.select("path", "modified", F.posexplode("header").alias("pos", "column"))
    first = cols.groupBy("path", "modified", F.lower("column").alias("lc")).agg(
        F.min(F.struct("pos", "column")).alias("_h")
    )
    stats = profile.select(
        F.col("source_path").alias("path"),
        F.col("file_modified").alias("modified"),
        F.col("col_name").alias("lc"),
        *[c for c in profile.columns if c not in ("source_path", "file_modified", "col_name")],
    )
    per_file = profile.groupBy(F.col("source_path").alias("path"), F.col("file_modified").alias("modified")).agg(
        F.max("n_rows").alias("rows"),
        F.max(F.when(F.col("col_name") == key.lower(), F.col("n_blank"))).alias("bad_key_rows"),
    )
    return (
        first.join(stats, ["path", "modified", "lc"], "left")
        .join(per_file, ["path", "modified"], "left")
        .select(
            "path",
            "modified",
            "lc",
            F.col("_h.pos").alias("pos"),
            F.col("_h.column").alias("column"),
            *[F.col(c) for c in stats.columns if c not in ("path", "modified", "lc")],
            type_from_counters().alias("inferred"),
            F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce("bad_key_rows", F.col("rows"), F.lit(0)).alias("bad_key_rows"),
        )
    )


def plan_loads(files: DataFrame, records: DataFrame, key: str = KEY, prefix: str = CSV_PREFIX) -> LoadPlan:
    """Decide, as if files were loaded one by one in (modified, path) order, which files
    load and which columns and types the target ends with.

    A file is rejected when a row's key is null or blank, or when a present value of a
    column the target already has fails that column's type; an accepted file adds its new
    columns, typed from its own values.  Because columns are only ever added, never
    retyped, the fold is decided column by column rather than file by file: each round is
    one distributed query for the earliest acceptable file that brings a new column, so
    rounds are bounded by the number of columns.  A last query then decides every file
    against the columns introduced before it.  Only the target schema reaches the Spark
    driver; the per-file profile stays distributed, written once to the shared folder
    because every round reads it.
    """
    spark = files.sparkSession
    csv = csv_files(files, prefix)
    profile_path = f"{new_run_dir(spark, 'load_plan')}/file_columns"
    file_columns(csv, file_profile(file_rows(csv, records)), key).write.parquet(profile_path)
    fc = spark.read.parquet(profile_path)
    order = _order_key(F.col("modified"), F.col("path"))

    columns: list[TargetColumn] = []
    introduced: list[tuple[str, str, int, str]] = []
    last = None
    while True:
        known = spark.createDataFrame([(c.name, c.type) for c in columns], "lc string, _t string")
        per_file = (
            fc.join(F.broadcast(known), "lc", "left")
            .groupBy("path", "modified")
            .agg(
                F.bool_and(F.col("_t").isNull() | (failure_count(F.col("_t")) == 0)).alias("_fits"),
                F.bool_or(F.col("_t").isNull()).alias("_new"),
                F.max("bad_key_rows").alias("_bad"),
            )
            .filter(F.col("_fits") & F.col("_new") & (F.col("_bad") == 0))
        )
        if last is not None:
            per_file = per_file.filter(order > F.struct(F.lit(last[0]).alias("m"), F.lit(last[1]).alias("p")))
        first = per_file.agg(F.min(order).alias("k")).first()["k"]
        if first is None:
            break
        fresh = (
            fc.filter((F.unix_micros("modified") == first["m"]) & (F.col("path") == first["p"]))
            .join(known, "lc", "left_anti")
            .orderBy("pos")
            .collect()
        )
        for r in fresh:
            columns.append(TargetColumn(len(columns) + 1, r["lc"], r["inferred"], r["path"]))
            introduced.append((r["lc"], r["inferred"], first["m"], first["p"]))
        last = (first["m"], first["p"])

    intro = spark.createDataFrame(introduced, "lc string, _t string, _m bigint, _p string")
    checked = fc.join(F.broadcast(intro), "lc", "left").withColumn(
        "_checked", F.col("_t").isNotNull() & (F.struct(F.col("_m").alias("m"), F.col("_p").alias("p")) < order)
    )
    failing = F.col("_checked") & (failure_count(F.col("_t")) > 0)
    verdicts = checked.groupBy("path", "modified").agg(
        F.max("rows").alias("rows"),
        F.max("bad_key_rows").alias("bad_key_rows"),
        F.min(F.when(failing, F.struct("pos", "lc", "_t"))).alias("_fail"),
    )
    decisions = csv.select("path", "modified").join(verdicts, ["path", "modified"], "left").select(
        "path",
        "modified",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("bad_key_rows", F.lit(0)).cast("bigint").alias("bad_key_rows"),
        F.when(F.coalesce("bad_key_rows", F.lit(0)) > 0, "error")
        .when(F.col("_fail").isNotNull(), "error")
        .otherwise("processed")
        .alias("status"),
        F.when(F.coalesce("bad_key_rows", F.lit(0)) > 0, F.lit("null or blank key"))
        .when(
            F.col("_fail").isNotNull(),
            F.format_string("values of %s do not fit %s", F.col("_fail.lc"), F.col("_fail._t")),
        )
        .alias("reason"),
    )
    return LoadPlan(columns=columns, decisions=decisions, file_columns=fc)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def schema_ddl(plan: LoadPlan, table: str, location: str, key: str = KEY) -> list[str]:
    """DDL that builds the target as the plan does: CREATE TABLE with the first accepted
    file's columns and a primary-key note on ``key`` (Parquet tables cannot enforce one),
    then one ALTER TABLE ... ADD COLUMNS per later file that brought new columns.  New
    columns get no default, so existing rows read them as null."""
    text = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    by_file: dict[str, list[TargetColumn]] = {}
    for c in plan.columns:
        by_file.setdefault(c.added_by, []).append(c)
    statements = []
    for i, (path, cols) in enumerate(by_file.items()):
        spec = ", ".join(f"{_quote(c.name)} {spark_type(c.type).upper()} COMMENT {text(c.type)}" for c in cols)
        if i == 0:
            statements.append(
                f"CREATE TABLE {table} ({spec}) USING parquet LOCATION {text(location)} "
                f"TBLPROPERTIES ('primary_key' = {text(key)}, 'created_from' = {text(path)})"
            )
        else:
            statements.append(f"ALTER TABLE {table} ADD COLUMNS ({spec})")
    return statements


def apply_schema(spark: SparkSession, plan: LoadPlan, table: str, location: str, key: str = KEY) -> DataFrame:
    """Run :func:`schema_ddl` on the session catalog and return the table's columns."""
    for statement in schema_ddl(plan, table, location, key):
        spark.sql(statement)
    return spark.table(table).limit(0)


def apply_loads(
    spark: SparkSession,
    records: DataFrame,
    plan: LoadPlan | Sequence[FileDecision],
    key: str = KEY,
    columns: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """The target after applying the accepted files in order to an empty table.

    A file replaces every earlier row of each (trimmed) key it holds and adds all its
    rows, repeats included.  So a row survives exactly when its file is the last accepted
    file, in (modified, path) order, holding its key: a grouped max per key (partially
    aggregated, so a hot key is combined before the shuffle) joined back on key and file, so
    that the rows of a hot key are spread over its files.
    """
    if isinstance(plan, LoadPlan):
        accepted = plan.accepted()
    else:
        listed = [(f.path, f.modified) for f in plan if f.status == "processed"]
        accepted = F.broadcast(spark.createDataFrame(listed, "path string, modified timestamp"))
    accepted = accepted.select(F.col("path").alias("source_path"), F.col("modified").alias("file_modified"))
    rows = records.join(accepted, ["source_path", "file_modified"], "left_semi").withColumn(
        "_key", F.trim(F.col(key))
    )
    order = _order_key(F.col("file_modified"), F.col("source_path"))
    latest = F.max_by(F.struct("source_path", "file_modified"), order)
    last = rows.groupBy("_key").agg(latest.alias("_last")).select("_key", "_last.*")
    kept = rows.join(last, ["_key", "source_path", "file_modified"])
    other = [c for c in columns if c != key]
    return kept.select("source_path", "line_no", F.col("_key").alias(key), *other)


def route_files(plan: LoadPlan, spark: SparkSession) -> DataFrame:
    """Per CSV file: rows, bad key rows, status and the destination under landing/."""
    ledger = plan.ledger(spark)
    return ledger.select(
        "path",
        "rows",
        "bad_key_rows",
        "status",
        F.concat(F.lit("landing/"), "status", F.lit("/"), F.regexp_extract("path", r"([^/]*)$", 1)).alias(
            "destination"
        ),
    )


def write_ledger(ledger: DataFrame, path: str) -> str:
    """Write the routing ledger partitioned by status."""
    ledger.write.mode("errorifexists").partitionBy("status").parquet(path)
    return path


def publish_table(df: DataFrame, root: str, version: str) -> str:
    """Write a new version of a table under ``root``; readers switch only after the write
    commits, so a failed load leaves the previous version intact."""
    path = f"{root.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path



def compare_reads(read: DataFrame, files: DataFrame, landing: DataFrame) -> DataFrame:
    """Records read from the files against the landing rows known of them.

    ``read`` has ``version_id``, ``line_no``, the text columns and ``rejected``; ``files``
    gives each ``version_id`` its ``path`` and ``modified``.  ``status`` is 'ragged' for
    rejected records, 'same', 'different' or 'extra' for the others, and 'missing' for
    landing rows that the file lacks.  Empty cells equal null.
    """
    cells = F.struct(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in TEXT_COLUMNS])
    named = files.select("version_id", F.col("path").alias("source_path"), F.col("modified").alias("file_modified"))
    known = (
        landing.join(named, ["source_path", "file_modified"])
        .select("version_id", "line_no", cells.alias("known")).dropDuplicates(["version_id", "line_no"])
    )
    own = read.select("version_id", "line_no", cells.alias("own"), F.col("rejected").isNotNull().alias("ragged"))
    status = (
        F.when(F.col("ragged"), "ragged")
        .when(F.col("own").isNull(), "missing")
        .when(F.col("known").isNull(), "extra")
        .when(F.col("own").eqNullSafe(F.col("known")), "same")
        .otherwise("different")
    )
    return (
        own.join(known, ["version_id", "line_no"], "full")
        .join(named.select("version_id", "source_path"), "version_id")
        .select("version_id", "source_path", "line_no", *[F.col(f"own.{c}").alias(c) for c in TEXT_COLUMNS], status.alias("status"))
    )
