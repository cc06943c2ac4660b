"""Data-quality operators: row checks, SQL rules, record rules, issues, quarantine and reports.

Row-level rules are Column predicates, so every check runs inside the JVM and all of
them fuse into one projection.  SQL rules are planned one by one against the view
``temp_data`` so that a broken rule becomes an issue instead of stopping the run.
User-supplied Python record functions run in Arrow batches through ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentflow.functions.text import (
    ALLOWED_CATEGORIES,
    EMAIL_PATTERN,
    category_fails,
    category_message,
    email_fails,
    price_fails,
)
from segmentflow.functions.time import utc_date
from segmentflow.session import new_run_dir

# Columns that identify one landing row.
ROW_ID = ("source_path", "file_modified", "line_no")
FILE_ID = ("source_path", "file_modified")

SQL_EXECUTION_ERROR = "SQL_EXECUTION_ERROR"
PYTHON_RULE_ERROR = "PYTHON_DQ_ERROR"


@dataclass(frozen=True)
class ColumnRule:
    """A row-level rule: ``fails()`` builds the predicate that marks a violating row."""

    error_type: str
    fails: Callable[[], Column]
    description: Callable[[], Column] | None = None


def _null_user_id() -> Column:
    return F.col("user_id").isNull()


def _bad_email() -> Column:
    return email_fails("email")


def _bad_category() -> Column:
    return category_fails("product_category")


def _bad_price() -> Column:
    return price_fails("price")


NULL_USER_ID = ColumnRule("NULL_USER_ID", _null_user_id)
INVALID_EMAIL_FORMAT = ColumnRule("INVALID_EMAIL_FORMAT", _bad_email)
INVALID_PRODUCT_CATEGORY = ColumnRule(
    "INVALID_PRODUCT_CATEGORY", _bad_category, lambda: category_message("product_category")
)
NON_POSITIVE_PRICE = ColumnRule("NON_POSITIVE_PRICE", _bad_price)

# The row-level rules, in reporting order.
ROW_RULES = (NULL_USER_ID, INVALID_EMAIL_FORMAT, INVALID_PRODUCT_CATEGORY, NON_POSITIVE_PRICE)

# Record rules by the name a rule set uses for them.
RECORD_RULES: Mapping[str, ColumnRule] = {
    "check_product_category_valid": INVALID_PRODUCT_CATEGORY,
    "check_price_positive": NON_POSITIVE_PRICE,
}


# --- single checks -----------------------------------------------------------------


def check_not_null(df: DataFrame, column: str = "user_id", keep: Sequence[str] = ROW_ID) -> DataFrame:
    """Rows whose ``column`` is null (blank text is not null)."""
    return df.filter(F.col(column).isNull()).select(*keep)


def check_pattern(
    df: DataFrame, column: str = "email", pattern: str = EMAIL_PATTERN, keep: Sequence[str] = ROW_ID
) -> DataFrame:
    """Rows whose non-null ``column`` does not match ``pattern`` in full; null passes."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.rlike(pattern)).select(*keep, column)


def check_unique(df: DataFrame, columns: Sequence[str] = ("order_id",), count_name: str = "n") -> DataFrame:
    """Keys that occur more than once, with their counts; nulls form one group.

    The count is a partial aggregate, so a hot key is combined before the shuffle.
    """
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def check_allowed(
    df: DataFrame,
    column: str = "product_category",
    values: Sequence[str] = ALLOWED_CATEGORIES,
    keep: Sequence[str] = ROW_ID,
) -> DataFrame:
    """Rows whose ``column`` is not exactly one of ``values``; null fails."""
    return df.filter(category_fails(column, values)).select(
        *keep, column, category_message(column).alias("description")
    )


def check_positive(df: DataFrame, column: str = "price", keep: Sequence[str] = ROW_ID) -> DataFrame:
    """Rows whose ``column`` is missing, not a number, not finite or not above zero."""
    return df.filter(price_fails(column)).select(*keep, column)


# --- row-level rule sets -------------------------------------------------------------


def error_types(rules: Sequence[ColumnRule] = ROW_RULES) -> Column:
    """Sorted distinct error types a row fails, as an array (empty when clean)."""
    hits = F.array(*[F.when(r.fails(), F.lit(r.error_type)) for r in rules])
    return F.array_sort(F.array_distinct(F.filter(hits, lambda x: x.isNotNull())))


def flag_rows(df: DataFrame, rules: Sequence[ColumnRule] = ROW_RULES, keep: Sequence[str] | None = None) -> DataFrame:
    """Every row with ``flagged`` and ``error_types``; one projection for all rules."""
    cols = list(keep) if keep is not None else df.columns
    return (
        df.select(*cols, error_types(rules).alias("error_types"))
        .withColumn("flagged", F.size("error_types") > 0)
    )


def violations_by_file(df: DataFrame, rules: Sequence[ColumnRule] = ROW_RULES) -> DataFrame:
    """Violations per (source_path, error_type), with the file's row count and share.

    One grouped pass counts every rule at once; the per-rule columns are then unpivoted.
    """
    types = [r.error_type for r in rules]
    per_file = df.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(r.fails()).alias(r.error_type) for r in rules]
    )
    long = per_file.unpivot(["source_path", "rows"], types, "error_type", "violations")
    return long.filter(F.col("violations") > 0).select(
        "source_path",
        "error_type",
        "violations",
        "rows",
        (F.col("violations") / F.col("rows")).alias("share"),
    )


def daily_trend(df: DataFrame, rules: Sequence[ColumnRule] = ROW_RULES, time_col: str = "ingested_at") -> DataFrame:
    """Per UTC day of ``time_col`` and rule: the day's rows and the failing rows (zeros kept)."""
    types = [r.error_type for r in rules]
    per_day = df.groupBy(utc_date(time_col).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(r.fails()).alias(r.error_type) for r in rules]
    )
    long = per_day.unpivot(["day", "rows"], types, "error_type", "violations")
    return long.select("day", "error_type", "rows", "violations")


# --- record identifiers --------------------------------------------------------------


def identify_records(
    df: DataFrame,
    id_col: str = "id",
    file_cols: Sequence[str] = FILE_ID,
    order_col: str = "line_no",
    block_size: int = 1 << 16,
) -> DataFrame:
    """Add ``record_identifier``: the row's id, or ``row_<n>`` when its file has no id column.

    ``n`` counts a file's distinct ``order_col`` values from 1, so repeated deliveries of a
    line share it.  Rows of files that have ids only meet a per-file flag (one row per
    file), so they are not shuffled; only files without ids are numbered.  Numbering works
    on distinct lines (repeats are combined inside each task before the shuffle) ranked
    inside blocks of ``block_size`` values, each block offset by the line count of the
    blocks before it, so one huge file is never ranked in a single task.  Rows without
    a file or line keep their id.
    """
    file_cols = list(file_cols)
    lines = df.groupBy(*file_cols, order_col).agg(F.bool_or(F.col(id_col).isNotNull()).alias("_line_has_id"))
    files = lines.groupBy(*file_cols).agg(F.bool_or("_line_has_id").alias("_has_id"))
    with_ids = df.join(files.filter(F.col("_has_id")).select(*file_cols), file_cols, "left_semi").withColumn(
        "record_identifier", F.col(id_col)
    )

    plain = lines.join(files.filter(~F.col("_has_id")).select(*file_cols), file_cols, "left_semi").withColumn(
        "_block", F.floor(F.col(order_col) / F.lit(block_size))
    )
    per_block = plain.groupBy(*file_cols, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*file_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(*file_cols, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*file_cols, "_block").orderBy(order_col)
    numbered = (
        plain.withColumn("_local", F.row_number().over(within))
        .join(offsets, [*file_cols, "_block"])
        .select(
            *file_cols,
            order_col,
            F.concat(F.lit("row_"), (F.col("_offset") + F.col("_local")).cast("string")).alias("record_identifier"),
        )
    )
    without_ids = df.join(numbered, [*file_cols, order_col], "inner")
    keyless = df.filter(
        F.greatest(*[F.col(c).isNull() for c in (*file_cols, order_col)])
    ).withColumn("record_identifier", F.col(id_col))
    return with_ids.unionByName(without_ids.select(*with_ids.columns)).unionByName(keyless)


# --- record rules --------------------------------------------------------------------


def run_record_rules(df: DataFrame, rules: Mapping[str, ColumnRule] = RECORD_RULES) -> DataFrame:
    """One row per (row, failing rule): the row id, rule_name, error_type and record_identifier.

    All rules are evaluated in one projection; failing ones are exploded with ``inline``.
    """
    hits = F.array(
        *[
            F.when(rule.fails(), F.struct(F.lit(name).alias("rule_name"), F.lit(rule.error_type).alias("error_type")))
            for name, rule in rules.items()
        ]
    )
    ided = identify_records(df)
    return ided.select(
        *ROW_ID, "record_identifier", F.inline(F.filter(hits, lambda x: x.isNotNull()))
    ).select(*ROW_ID, "rule_name", "error_type", "record_identifier")


PYTHON_FAILURE_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("file_modified", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("record_identifier", T.StringType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)


def run_python_record_rules(df: DataFrame, functions: Mapping[str, Callable[[dict], dict | None]]) -> DataFrame:
    """Call each ``f(record) -> dict | None`` on every record, in Arrow batches.

    A returned dict is a failure (its ``error_type`` and ``description`` keys are used);
    an exception becomes a ``PYTHON_DQ_ERROR`` failure for that record and rule only.
    Records are plain dicts of column name to value, as a CSV reader would give them; each
    function gets its own, so that none sees what another changes.
    """
    ided = identify_records(df)
    names = list(functions)

    def evaluate(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                for name in names:
                    try:
                        result = functions[name](dict(rec))
                    except Exception as err:  # a broken rule must not stop the others
                        result = {"error_type": PYTHON_RULE_ERROR, "description": str(err) or type(err).__name__}
                    if result:
                        out.append(
                            {
                                "source_path": rec.get("source_path"),
                                "file_modified": rec.get("file_modified"),
                                "line_no": rec.get("line_no"),
                                "record_identifier": rec.get("record_identifier"),
                                "rule_name": name,
                                "error_type": str(result.get("error_type", "Python_Rule")),
                                "description": str(result.get("description") or result.get("error_type", name)),
                            }
                        )
            yield pd.DataFrame(out, columns=PYTHON_FAILURE_SCHEMA.fieldNames())

    return ided.mapInPandas(evaluate, PYTHON_FAILURE_SCHEMA)


# --- SQL rules -----------------------------------------------------------------------


@dataclass(frozen=True)
class SqlRule:
    rule_name: str
    error_type: str
    query: str
    description: str = ""


def sql_rules_from(rules: DataFrame) -> list[SqlRule]:
    """Enabled SQL rules of a rule table, in ``position`` order (a small configuration table)."""
    rows = rules.filter(F.col("enabled") & (F.col("kind") == "sql")).orderBy("position").collect()
    return [SqlRule(r["rule_name"], r["error_type"], r["query"], r["description"] or "") for r in rows]


def record_rules_from(rules: DataFrame, known: Mapping[str, ColumnRule] = RECORD_RULES) -> dict[str, ColumnRule]:
    """Enabled record rules of a rule table that name a known rule, in ``position`` order."""
    rows = rules.filter(F.col("enabled") & (F.col("kind") == "record")).orderBy("position").collect()
    return {r["rule_name"]: known[r["rule_name"]] for r in rows if r["rule_name"] in known}


def is_read_failure(err: Exception) -> bool:
    """Whether an error is the input's and not a rule's: its files are missing or damaged."""
    return any(mark in str(err) for mark in ("FAILED_READ_FILE", "PATH_NOT_FOUND", "FileNotFoundException"))


def plan_sql_rule(spark: SparkSession, rule: SqlRule) -> tuple[DataFrame | None, str | None]:
    """Plan one rule; analysis errors (a missing column, bad syntax) come back as text."""
    try:
        return spark.sql(rule.query), None
    except Exception as err:  # analysis and parse errors surface here, eagerly
        return None, f"{type(err).__name__}: {err}"


def register_temp_data(temp_data: DataFrame, view: str = "temp_data") -> None:
    temp_data.createOrReplaceTempView(view)


def _json_of_row(df: DataFrame) -> Column:
    return F.to_json(
        F.struct(*[df[f"`{c}`"] for c in df.columns]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    )


SQL_RESULT_SCHEMA = "rule_name string, error_type string, result string"


def run_sql_rules(spark: SparkSession, temp_data: DataFrame, rules: Sequence[SqlRule]) -> DataFrame:
    """Every row each rule returns, as JSON in the query's column order, nulls kept.

    Each rule runs and is written on its own.  One that cannot be planned or fails while it
    runs yields one ``SQL_EXECUTION_ERROR`` row with a null result; unreadable input raises.
    """
    register_temp_data(temp_data)
    out = new_run_dir(spark, "sql_rules")
    parts = []
    for n, rule in enumerate(rules):
        planned, _ = plan_sql_rule(spark, rule)
        try:
            if planned is not None:
                found = planned.select(
                    F.lit(rule.rule_name).alias("rule_name"),
                    F.lit(rule.error_type).alias("error_type"),
                    _json_of_row(planned).alias("result"),
                )
                found.write.parquet(f"{out}/{n}")
                parts.append(spark.read.schema(SQL_RESULT_SCHEMA).parquet(f"{out}/{n}"))
                continue
        except Exception as err:
            if is_read_failure(err):
                raise
        parts.append(spark.createDataFrame([(rule.rule_name, SQL_EXECUTION_ERROR, None)], SQL_RESULT_SCHEMA))
    if not parts:
        return spark.createDataFrame([], SQL_RESULT_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@dataclass(frozen=True)
class RuleOutcome:
    rule_name: str
    kind: str
    error_type: str
    violations: int | None
    status: str
    error: str | None = None


def count_sql_rules(spark: SparkSession, temp_data: DataFrame, rules: Sequence[SqlRule]) -> list[RuleOutcome]:
    """Violation counts of SQL rules.  All plannable rules are counted in one job; if that
    job fails at run time, rules are counted one by one so only the broken rule errs."""
    register_temp_data(temp_data)
    planned = {}
    outcomes: dict[str, RuleOutcome] = {}
    for rule in rules:
        df, error = plan_sql_rule(spark, rule)
        if df is None:
            outcomes[rule.rule_name] = RuleOutcome(rule.rule_name, "sql", rule.error_type, None, "error", error)
        else:
            planned[rule.rule_name] = df
    counts: dict[str, int] = {}
    if planned:
        # Counting a value built from every column keeps each column evaluated, so a
        # rule that fails while computing a column is not hidden by column pruning.
        counters = [
            df.agg(F.count(_json_of_row(df)).alias("n")).select(F.lit(name).alias("rule_name"), "n")
            for name, df in planned.items()
        ]
        union = counters[0]
        for c in counters[1:]:
            union = union.unionByName(c)
        try:
            counts = {r["rule_name"]: r["n"] for r in union.collect()}
        except Exception as failure:  # a rule failed while running: isolate it
            if is_read_failure(failure):
                raise
            for name, df in planned.items():
                try:
                    counts[name] = df.agg(F.count(_json_of_row(df))).first()[0]
                except Exception as err:
                    rule = next(r for r in rules if r.rule_name == name)
                    outcomes[name] = RuleOutcome(name, "sql", rule.error_type, None, "error", str(err))
    for rule in rules:
        if rule.rule_name in counts:
            n = int(counts[rule.rule_name])
            outcomes[rule.rule_name] = RuleOutcome(rule.rule_name, "sql", rule.error_type, n, "violated" if n else "ok")
    return [outcomes[r.rule_name] for r in rules]


def count_record_rules(temp_data: DataFrame, rules: Mapping[str, ColumnRule]) -> list[RuleOutcome]:
    """Violation counts of all Column record rules in one pass."""
    if not rules:
        return []
    row = temp_data.agg(*[F.count_if(rule.fails()).alias(f"r{i}") for i, rule in enumerate(rules.values())]).first()
    out = []
    for i, (name, rule) in enumerate(rules.items()):
        n = int(row[f"r{i}"])
        out.append(RuleOutcome(name, "record", rule.error_type, n, "violated" if n else "ok"))
    return out


OUTCOME_SCHEMA = "rule_name string, kind string, error_type string, violations bigint, status string"


def outcomes_frame(spark: SparkSession, outcomes: Iterable[RuleOutcome]) -> DataFrame:
    rows = [(o.rule_name, o.kind, o.error_type, o.violations, o.status) for o in outcomes]
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)


# --- quarantine ----------------------------------------------------------------------


def quarantine_folder(error_type: str, run_id: str) -> str:
    return f"{error_type.lower()}/{run_id}/"


def quarantine(
    violations: Mapping[str, tuple[str, DataFrame]], root: str, run_id: str, started: set[str] | None = None
) -> list[tuple[str, str, int]]:
    """Write each rule's violating rows as headed CSV under ``<error type>/<run_id>/``.

    ``violations`` maps rule name to (error type, rows).  Rows are counted while they are
    written (an observation), so each rule's rows are computed once.  Returns
    (rule name, folder, rows written); rules with no rows write nothing.  Calls that belong
    to one run share ``started``, the folders that the run has written to.
    """
    written = []
    started = set() if started is None else started
    for name, (error_type, rows) in violations.items():
        folder = quarantine_folder(error_type, run_id)
        obs = Observation(f"quarantine_{len(written)}_{run_id}")
        observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        # The first rule of a folder replaces it, so rerunning a run id does not
        # duplicate rows; later rules sharing the error type add to it.
        mode = "append" if folder in started else "overwrite"
        started.add(folder)
        observed.write.mode(mode).option("header", True).option("escape", '"').csv(f"{root.rstrip('/')}/{folder}")
        n = int(obs.get["rows"])
        written.append((name, folder, n))
    return written


def csv_ready(df: DataFrame) -> DataFrame:
    """CSV cannot hold arrays or structs: write them as JSON text."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
            out.append(F.to_json(F.col(f"`{field.name}`")).alias(field.name))
        else:
            out.append(F.col(f"`{field.name}`"))
    return df.select(*out)


# --- issues and report ---------------------------------------------------------------

ISSUE_SCHEMA = "rule_name string, kind string, error_type string, count bigint, record_identifier string, source_path string"


def collect_issues(spark: SparkSession, sql_outcomes: Sequence[RuleOutcome], record_failures: DataFrame) -> DataFrame:
    """One issue per violated SQL rule (with its count), one per SQL rule that could not
    run, and one per (row, failing record rule) with the record identifier and path."""
    rows = []
    for o in sql_outcomes:
        if o.status == "error":
            rows.append((o.rule_name, "execution", SQL_EXECUTION_ERROR, None, None, None))
        elif o.violations:
            rows.append((o.rule_name, "sql", o.error_type, o.violations, None, None))
    rule_issues = spark.createDataFrame(rows, ISSUE_SCHEMA)
    record_issues = record_failures.select(
        "rule_name",
        F.lit("record").alias("kind"),
        "error_type",
        F.lit(1).cast("bigint").alias("count"),
        "record_identifier",
        "source_path",
    )
    return rule_issues.unionByName(record_issues)


def quality_report(issues: DataFrame, job_name: str, input_path: str, timestamp: str) -> DataFrame:
    """One report row when any issue exists, else none.  ``total_errors`` counts issues,
    not violating rows."""
    return (
        issues.agg(
            F.count(F.lit(1)).alias("total_errors"),
            F.count_if(F.col("kind") == "sql").alias("sql_issues"),
            F.count_if(F.col("kind") == "record").alias("record_issues"),
            F.count_if(F.col("kind") == "execution").alias("execution_errors"),
        )
        .filter(F.col("total_errors") > 0)
        .select(
            F.lit(job_name).alias("job_name"),
            F.lit(input_path).alias("input_path"),
            F.lit(timestamp).alias("timestamp"),
            "total_errors",
            "sql_issues",
            "record_issues",
            "execution_errors",
        )
    )


def report_messages(report: DataFrame, issues_path: str | None = None) -> DataFrame:
    """Notification messages (subject, body) for report rows; the body is the report as JSON.

    Issues are not inlined: a run can have an issue per row, so the body points to where
    the issue table was written.
    """
    body = F.struct(*report.columns, F.lit(issues_path).alias("issues_path"))
    return report.select(
        F.format_string("Data quality issues in %s: %d issue(s)", "input_path", "total_errors").alias("subject"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("body"),
    )


def critical_message(spark: SparkSession, job_name: str, input_path: str, error: str) -> DataFrame:
    """The message sent when the input cannot be read at all."""
    return spark.createDataFrame(
        [(f"CRITICAL: {job_name} could not read {input_path}", error)], "subject string, body string"
    )


def notify(messages: DataFrame, topic: str) -> None:
    """Publish messages by appending them as JSON lines to a topic folder, which a
    delivery service (mail, chat, pager) drains."""
    messages.write.mode("append").json(topic)
