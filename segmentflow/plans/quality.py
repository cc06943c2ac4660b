"""Validation jobs over the landing rows: single checks, rule runs, quarantine, issues and
the report.  ``temp_data`` is every landing row, repeated deliveries included."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from segmentflow.functions.time import utc_timestamp
from segmentflow.operators import arrivals
from segmentflow.operators import quality as q
from segmentflow.operators.load import csv_files
from segmentflow.session import new_run_dir
from segmentflow.sources.tables import LANDING_FILES, LANDING_RECORDS, QUALITY_RULES, read_table
from segmentflow.streaming.ingest import incremental_scan

JOB_NAME = "quality-check"
INPUT_PATH = "landing/csv/"
RUN_TS = "2026-04-01T00:00:00Z"
RUN_ID = "20260401000000"
# The first incremental run sees the landing area as it stood at this time.
FIRST_SCAN_CUTOFF = "2026-03-16T00:00:00"
# Order ids are checked at these times, and a last time for all files since.
ORDER_CHECKS = ("2026-01-01T00:00:00", "2026-03-01T00:00:00", "2026-03-16T00:00:00")


def _temp_data(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDING_RECORDS)


@contextmanager
def _critical_message_on_failure(spark: SparkSession, out: str) -> Iterator[None]:
    """Sends a critical message when the job cannot finish, such as on unreadable input."""
    try:
        yield
    except Exception as err:
        q.notify(q.critical_message(spark, JOB_NAME, INPUT_PATH, str(err)), f"{out}/topic")
        raise


def check_null_user_id(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose user_id is null."""
    return q.check_not_null(_temp_data(spark, root), "user_id")


def check_email_format(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose e-mail is not a well-formed address; null passes."""
    return q.check_pattern(_temp_data(spark, root), "email")


def check_duplicate_order_id(spark: SparkSession, root: str) -> DataFrame:
    """order_id values (as text, nulls as one group) occurring more than once."""
    return q.check_unique(_temp_data(spark, root), ["order_id"], "n")


def check_product_category(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose category is not exactly one of the allowed four, with a message."""
    return q.check_allowed(_temp_data(spark, root), "product_category")


def check_price_positive(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose price is missing, not a number, not finite or not above zero."""
    return q.check_positive(_temp_data(spark, root), "price")


def clean_landing_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split rows into clean and flagged by the row-level rules; both sets are written
    (flagged with their error types) and the result is read back from what was written."""
    out = out or new_run_dir(spark, "clean_landing_rows")
    flagged = q.flag_rows(_temp_data(spark, root))
    flagged.write.mode("errorifexists").partitionBy("flagged").parquet(out)
    back = spark.read.parquet(out)
    return back.select(
        "source_path", "file_modified", "line_no", F.col("flagged").cast("boolean").alias("flagged"), "error_types"
    )


def identify_records(spark: SparkSession, root: str) -> DataFrame:
    """Every row with its id, or row_<n> when its file has no id column."""
    ided = q.identify_records(_temp_data(spark, root))
    return ided.select("source_path", "file_modified", "line_no", "record_identifier")


def run_record_rules(spark: SparkSession, root: str) -> DataFrame:
    """One row per (row, failing record rule) with the record identifier; both rules always run."""
    return q.run_record_rules(_temp_data(spark, root), q.RECORD_RULES)


def check_quantity_positive(record: dict) -> dict | None:
    """A whole quantity above zero; raises if the text is no whole number."""
    if record["quantity"] is None:
        return None
    number = re.fullmatch("([+-]?)([0-9]+)", record["quantity"].strip(" "))
    if not number:
        raise ValueError(f"quantity is not a whole number: {record['quantity']!r}")
    if number[1] == "-" or not number[2].strip("0"):
        return {"error_type": "NON_POSITIVE_QUANTITY", "description": f"quantity is {number[0]}"}
    return None


def check_coupon_has_order(record: dict) -> dict | None:
    """A coupon is used with an order."""
    if (record["coupon_code"] or "").strip(" ") and not (record["order_id"] or "").strip(" "):
        return {"error_type": "COUPON_WITHOUT_ORDER", "description": f"coupon {record['coupon_code']} has no order"}
    return None


def python_record_rules(
    spark: SparkSession, root: str, rules: Sequence[Callable[[dict], dict | None]] = (check_quantity_positive, check_coupon_has_order)
) -> DataFrame:
    """One row per row and user-written rule that fails or raises on it."""
    found = q.run_python_record_rules(_temp_data(spark, root), {rule.__name__: rule for rule in rules})
    return found.select(*q.ROW_ID, "rule_name", "error_type", "description", "record_identifier")


def run_sql_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each enabled SQL rule's rows as JSON; a rule that cannot run gives one error row."""
    rules = q.sql_rules_from(read_table(spark, root, QUALITY_RULES))
    return q.run_sql_rules(spark, _temp_data(spark, root), rules)


def _issues(spark: SparkSession, root: str) -> DataFrame:
    temp_data = _temp_data(spark, root)
    rules_table = read_table(spark, root, QUALITY_RULES)
    sql_outcomes = q.count_sql_rules(spark, temp_data, q.sql_rules_from(rules_table))
    failures = q.run_record_rules(temp_data, q.record_rules_from(rules_table))
    return q.collect_issues(spark, sql_outcomes, failures)


def collect_issues(spark: SparkSession, root: str) -> DataFrame:
    """SQL rule issues, execution errors and record rule failures in one list."""
    return _issues(spark, root)


def quality_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The validation report (no row when the data is clean); sent as a notification."""
    out = out or new_run_dir(spark, "quality_report")
    with _critical_message_on_failure(spark, out):
        _issues(spark, root).write.mode("errorifexists").parquet(f"{out}/issues")
    issues = spark.read.parquet(f"{out}/issues")
    report = q.quality_report(issues, JOB_NAME, INPUT_PATH, RUN_TS)
    q.notify(q.report_messages(report, f"{out}/issues"), f"{out}/topic")
    return report


def quality_violations_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Row-level violations per landing file and error type with the file's share."""
    return q.violations_by_file(_temp_data(spark, root))


def quality_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rows and violations per ingestion day and row-level rule."""
    return q.daily_trend(_temp_data(spark, root))


def run_quality_check(
    spark: SparkSession, temp_data: DataFrame, rules_table: DataFrame, out: str, run_id: str = RUN_ID
) -> tuple[list[q.RuleOutcome], list[tuple[str, str, int]]]:
    """Run every enabled rule in position order, quarantining each rule's violating rows.

    SQL rules that cannot be planned are reported as errors; a rule that fails while it runs
    is isolated the same way.  Each rule runs once: its rows are written to a work folder and
    counted, and copied to the quarantine if there are any.  Violations never fail the run;
    input that cannot be read does.
    """
    q.register_temp_data(temp_data)
    ordered = rules_table.filter(F.col("enabled")).orderBy("position").collect()
    record_rules = q.record_rules_from(rules_table)
    outcomes: list[q.RuleOutcome] = []
    written: list[tuple[str, str, int]] = []
    started: set[str] = set()
    for position, r in enumerate(ordered):
        name, kind, error_type = r["rule_name"], r["kind"], r["error_type"]
        if kind == "sql":
            rows, error = q.plan_sql_rule(spark, q.SqlRule(name, error_type, r["query"]))
        elif name in record_rules:
            rows, error = temp_data.filter(record_rules[name].fails()), None
        else:
            rows, error = None, f"unknown record rule {name}"
        if rows is None:
            outcomes.append(q.RuleOutcome(name, kind, error_type, None, "error", error))
            continue
        try:
            counted, found = Observation(), f"{out}/rules/{position}"
            q.csv_ready(rows).observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(found)
            if not counted.get["rows"]:
                outcomes.append(q.RuleOutcome(name, kind, error_type, 0, "ok"))
                continue
            result = q.quarantine({name: (error_type, spark.read.parquet(found))}, f"{out}/quarantine", run_id, started)
        except Exception as err:  # the rule failed while running; the others still run
            if q.is_read_failure(err):
                raise
            outcomes.append(q.RuleOutcome(name, kind, error_type, None, "error", str(err)))
            continue
        n = result[0][2]
        written.extend(result)
        outcomes.append(q.RuleOutcome(name, kind, error_type, n, "violated" if n else "ok"))
    return outcomes, written


def quality_check_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the landing rows against the enabled rule set, quarantine violations,
    send a report when anything is wrong, and return each rule's outcome.

    An unreadable input sends a critical message and fails the run.
    """
    out = out or new_run_dir(spark, "quality_check_run")
    with _critical_message_on_failure(spark, out):
        outcomes, _ = run_quality_check(spark, _temp_data(spark, root), read_table(spark, root, QUALITY_RULES), out)
    result = q.outcomes_frame(spark, outcomes)
    if any(o.status != "ok" for o in outcomes):
        body = result.agg(F.to_json(F.collect_list(F.struct(*result.columns)), {"ignoreNullFields": "false"}).alias("body"))
        message = body.select(
            F.format_string("Data quality issues in %s (run %s)", F.lit(INPUT_PATH), F.lit(RUN_ID)).alias("subject"),
            "body",
        )
        q.notify(message, f"{out}/topic")
    return result


def quarantine_violations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every violated rule's rows, with headers, to '<error type>/<run id>/' and
    return the rows written per folder.  The input is left untouched."""
    out = out or new_run_dir(spark, "quarantine_violations")
    _, written = run_quality_check(spark, _temp_data(spark, root), read_table(spark, root, QUALITY_RULES), out)
    rows = [(folder, n) for _, folder, n in written]
    df = spark.createDataFrame(rows, "folder string, rows bigint")
    return df.groupBy("folder").agg(F.sum("rows").cast("bigint").alias("rows"))


def incremental_quality_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Two bookmarked validation runs: the first sees the CSV files that existed at the
    cutoff, the second all of them but reads only files the bookmark has not seen."""
    out = out or new_run_dir(spark, "incremental_quality_scan")
    files = csv_files(read_table(spark, root, LANDING_FILES))
    records = _temp_data(spark, root)
    bookmark = f"{out}/bookmark"
    first = incremental_scan(spark, files.filter(F.col("modified") < utc_timestamp(FIRST_SCAN_CUTOFF)), records, bookmark, 1)
    second = incremental_scan(spark, files, records, bookmark, 2)
    return first.unionByName(second)


def incremental_duplicate_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order ids of each landing file that repeat one of that file or of an earlier one.  Every
    run reads only files that arrived since the last, and finds older order ids in an index."""
    out = out or new_run_dir(spark, "incremental_duplicate_orders")
    for until in (*map(utc_timestamp, ORDER_CHECKS), None):
        arrivals.check_new_files(_temp_data(spark, root), "order_id", out, until)
    return arrivals.repeats_found(spark, out, "order_id")


# --- reference SQL (DuckDB dialect) stating what the jobs above return ------------------

NULL_USER_ID_ROWS_SQL = """
SELECT source_path, file_modified, line_no FROM landing_records WHERE user_id IS NULL
"""

MALFORMED_EMAIL_ROWS_SQL = r"""
SELECT source_path, file_modified, line_no, email FROM landing_records
WHERE email IS NOT NULL
  AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
"""

REPEATED_ORDER_IDS_SQL = """
SELECT order_id, COUNT(*) AS n FROM landing_records GROUP BY order_id HAVING COUNT(*) > 1
"""

ORDER_IDS_REPEATED_BY_FILE_SQL = """
WITH files AS (SELECT source_path, file_modified, order_id, COUNT(*) AS rows FROM landing_records GROUP BY ALL),
seen AS (
  SELECT *, CAST(SUM(rows) OVER w - rows AS BIGINT) AS earlier, first_value(source_path) OVER w AS first_path
  FROM files WINDOW w AS (PARTITION BY order_id ORDER BY file_modified, source_path))
SELECT source_path, file_modified, order_id, rows, earlier, first_path FROM seen WHERE rows + earlier > 1
"""

INVALID_CATEGORY_ROWS_SQL = """
SELECT source_path, file_modified, line_no, product_category,
       'Invalid product category: ' || COALESCE(product_category, 'None') AS description
FROM landing_records
WHERE product_category IS NULL
   OR product_category NOT IN ('Electronics', 'Books', 'Clothing', 'Home & Kitchen')
"""

# A price passes when, trimmed, it is a plain decimal number whose value is finite and > 0.
_VALID_PRICE = r"""COALESCE(
    regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) AND TRY_CAST(trim(price) AS DOUBLE) > 0, FALSE)"""

INVALID_PRICE_ROWS_SQL = f"""
SELECT source_path, file_modified, line_no, price FROM landing_records WHERE NOT {_VALID_PRICE}
"""

_ROW_RULE_FLAGS = rf"""
    user_id IS NULL AS f_null,
    COALESCE(email IS NOT NULL AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}'), FALSE) AS f_email,
    COALESCE(product_category NOT IN ('Electronics', 'Books', 'Clothing', 'Home & Kitchen'), TRUE) AS f_category,
    NOT {_VALID_PRICE} AS f_price
"""

VIOLATIONS_PER_FILE_SQL = f"""
WITH flags AS (SELECT source_path, {_ROW_RULE_FLAGS} FROM landing_records),
per_file AS (
  SELECT source_path, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE f_null) AS v_null, COUNT(*) FILTER (WHERE f_email) AS v_email,
         COUNT(*) FILTER (WHERE f_category) AS v_category, COUNT(*) FILTER (WHERE f_price) AS v_price
  FROM flags GROUP BY source_path),
long AS (
  SELECT source_path, 'NULL_USER_ID' AS error_type, v_null AS violations, rows FROM per_file
  UNION ALL SELECT source_path, 'INVALID_EMAIL_FORMAT', v_email, rows FROM per_file
  UNION ALL SELECT source_path, 'INVALID_PRODUCT_CATEGORY', v_category, rows FROM per_file
  UNION ALL SELECT source_path, 'NON_POSITIVE_PRICE', v_price, rows FROM per_file)
SELECT source_path, error_type, violations, rows, violations / rows AS share FROM long WHERE violations > 0
"""

DAILY_VIOLATIONS_SQL = f"""
WITH flags AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, {_ROW_RULE_FLAGS} FROM landing_records),
per_day AS (
  SELECT day, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE f_null) AS v_null, COUNT(*) FILTER (WHERE f_email) AS v_email,
         COUNT(*) FILTER (WHERE f_category) AS v_category, COUNT(*) FILTER (WHERE f_price) AS v_price
  FROM flags GROUP BY day)
SELECT day, 'NULL_USER_ID' AS error_type, rows, v_null AS violations FROM per_day
UNION ALL SELECT day, 'INVALID_EMAIL_FORMAT', rows, v_email FROM per_day
UNION ALL SELECT day, 'INVALID_PRODUCT_CATEGORY', rows, v_category FROM per_day
UNION ALL SELECT day, 'NON_POSITIVE_PRICE', rows, v_price FROM per_day
"""

CLEAN_AND_FLAGGED_ROWS_SQL = f"""
WITH flags AS (SELECT source_path, file_modified, line_no, {_ROW_RULE_FLAGS} FROM landing_records)
SELECT source_path, file_modified, line_no,
       (f_null OR f_email OR f_category OR f_price) AS flagged,
       list_sort(list_filter([
         CASE WHEN f_category THEN 'INVALID_PRODUCT_CATEGORY' END,
         CASE WHEN f_email THEN 'INVALID_EMAIL_FORMAT' END,
         CASE WHEN f_price THEN 'NON_POSITIVE_PRICE' END,
         CASE WHEN f_null THEN 'NULL_USER_ID' END], lambda x: x IS NOT NULL)) AS error_types
FROM flags
"""

RECORD_IDENTIFIERS_SQL = """
WITH files AS (
  SELECT source_path, file_modified, bool_or(id IS NOT NULL) AS has_id
  FROM landing_records GROUP BY source_path, file_modified)
SELECT r.source_path, r.file_modified, r.line_no,
       CASE WHEN f.has_id THEN r.id
            ELSE 'row_' || CAST(dense_rank() OVER (PARTITION BY r.source_path, r.file_modified ORDER BY r.line_no) AS VARCHAR)
       END AS record_identifier
FROM landing_records r JOIN files f USING (source_path, file_modified)
"""

RECORD_RULE_FAILURES_SQL = f"""
WITH ids AS (SELECT DISTINCT * FROM ({RECORD_IDENTIFIERS_SQL})),
flags AS (
  SELECT source_path, file_modified, line_no,
         COALESCE(product_category NOT IN ('Electronics', 'Books', 'Clothing', 'Home & Kitchen'), TRUE) AS f_category,
         NOT {_VALID_PRICE} AS f_price
  FROM landing_records)
SELECT f.source_path, f.file_modified, f.line_no, 'check_product_category_valid' AS rule_name,
       'INVALID_PRODUCT_CATEGORY' AS error_type, i.record_identifier
FROM flags f JOIN ids i USING (source_path, file_modified, line_no)
WHERE f.f_category
UNION ALL
SELECT f.source_path, f.file_modified, f.line_no, 'check_price_positive', 'NON_POSITIVE_PRICE', i.record_identifier
FROM flags f JOIN ids i USING (source_path, file_modified, line_no)
WHERE f.f_price
"""
