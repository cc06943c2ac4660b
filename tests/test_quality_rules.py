"""Edge cases of the row rules, SQL rules, record rules, identifiers and the report."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from segmentflow.operators import quality as q

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
LANDING_SCHEMA = (
    "source_path string, file_modified timestamp, line_no int, id string, user_id string, email string, "
    "order_id string, product_category string, price string"
)


def landing(spark, rows):
    """Landing rows (made up for the test): (path, line, id, user, email, order, category, price)."""
    full = [(p, T0, line, i, u, e, o, c, pr) for (p, line, i, u, e, o, c, pr) in rows]
    return spark.createDataFrame(full, LANDING_SCHEMA)


def test_email_rule(spark):
    emails = {
        "a@example.com": False,
        None: False,
        "A.B+tag@Example.CO.uk": False,
        "example.com": True,
        "user@localhost": True,
        "a@b.c": True,
        "a@example.com\n": True,
        "ünï@example.com": True,
        " a@example.com": True,
        "": True,
    }
    rows = [("f", i, None, "1", e, str(i), "Books", "1") for i, e in enumerate(emails)]
    got = {r["email"] for r in q.check_pattern(landing(spark, rows), "email").collect()}
    assert got == {e for e, bad in emails.items() if bad}


def test_category_rule(spark):
    cats = ["Books", "books", " Clothing", None, "", "Home & Kitchen", "Toys", "Electronics"]
    rows = [("f", i, None, "1", None, str(i), c, "1") for i, c in enumerate(cats)]
    got = {(r["product_category"], r["description"]) for r in q.check_allowed(landing(spark, rows)).collect()}
    assert got == {
        ("books", "Invalid product category: books"),
        (" Clothing", "Invalid product category:  Clothing"),
        (None, "Invalid product category: None"),
        ("", "Invalid product category: "),
        ("Toys", "Invalid product category: Toys"),
    }


def test_price_rule(spark):
    prices = {
        "9.99": False, " 9.99 ": False, "1e3": False, "+2": False, "1.": False, ".5": False,
        "0": True, "-4.50": True, "free": True, "NaN": True, "Infinity": True, "1,299.00": True,
        "$9.99": True, "": True, None: True, "1e400": True, "1d": True, "0x10": True,
    }
    rows = [("f", i, None, "1", None, str(i), "Books", p) for i, p in enumerate(prices)]
    got = {r["price"] for r in q.check_positive(landing(spark, rows)).collect()}
    assert got == {p for p, bad in prices.items() if bad}


def test_duplicate_keys_include_null_group(spark):
    orders = ["1", "1", "1", None, None, "2", " 1"]
    rows = [("f", i, None, "1", None, o, "Books", "1") for i, o in enumerate(orders)]
    got = {(r["order_id"], r["n"]) for r in q.check_unique(landing(spark, rows), ["order_id"]).collect()}
    assert got == {("1", 3), (None, 2)}


def test_flags_partition_the_input(spark):
    rows = [
        ("f", 1, None, None, "bad", "1", "books", "free"),
        ("f", 2, None, "7", "a@example.com", "2", "Books", "3.5"),
        ("f", 3, None, "8", None, "3", "Books", "0"),
    ]
    flagged = {r["line_no"]: (r["flagged"], r["error_types"]) for r in q.flag_rows(landing(spark, rows)).collect()}
    assert flagged[1] == (True, ["INVALID_EMAIL_FORMAT", "INVALID_PRODUCT_CATEGORY", "NON_POSITIVE_PRICE", "NULL_USER_ID"])
    assert flagged[2] == (False, [])
    assert flagged[3] == (True, ["NON_POSITIVE_PRICE"])


def test_identifiers_count_distinct_lines_across_blocks(spark):
    # made-up files: one without ids with gaps and repeated lines, one with ids
    lines = [2, 3, 3, 7, 8, 8, 8, 20, 21, 40]
    rows = [("noid", n, None, "1", None, "o", "Books", "1") for n in lines]
    rows += [("ids", n, f"id{n}" if n != 3 else None, "1", None, "o", "Books", "1") for n in [2, 3, 4]]
    df = landing(spark, rows)
    got = q.identify_records(df, block_size=4).select("source_path", "line_no", "record_identifier").collect()
    ranks = {n: i + 1 for i, n in enumerate(sorted(set(lines)))}
    for r in got:
        if r["source_path"] == "noid":
            assert r["record_identifier"] == f"row_{ranks[r['line_no']]}"
        else:
            assert r["record_identifier"] == (None if r["line_no"] == 3 else f"id{r['line_no']}")
    assert len(got) == len(rows)


def test_sql_rules_survive_a_broken_rule(spark):
    df = landing(spark, [("f", 1, None, None, None, "1", "Books", "1"), ("f", 2, None, "5", None, "2", "Books", "1")])
    rules = [
        q.SqlRule("nulls", "NULL_USER_ID", "SELECT line_no, user_id, email FROM temp_data WHERE user_id IS NULL"),
        q.SqlRule("missing", "INVALID_COUPON", "SELECT * FROM temp_data WHERE discount_code = 'x'"),
    ]
    rows = q.run_sql_rules(spark, df, rules).collect()
    by_rule = {r["rule_name"]: r for r in rows}
    assert by_rule["nulls"]["result"] == '{"line_no":1,"user_id":null,"email":null}'
    assert by_rule["missing"]["error_type"] == "SQL_EXECUTION_ERROR" and by_rule["missing"]["result"] is None
    outcomes = q.count_sql_rules(spark, df, rules)
    assert [(o.rule_name, o.violations, o.status) for o in outcomes] == [("nulls", 1, "violated"), ("missing", None, "error")]


def test_runtime_failure_is_isolated(spark):
    df = landing(spark, [("f", 1, None, "x", None, "1", "Books", "1")])
    rules = [
        q.SqlRule("fails_late", "BOOM", "SELECT raise_error('boom') AS x FROM temp_data"),
        q.SqlRule("fine", "NONE", "SELECT * FROM temp_data WHERE user_id IS NULL"),
    ]
    outcomes = {o.rule_name: o for o in q.count_sql_rules(spark, df, rules)}
    assert outcomes["fails_late"].status == "error"
    assert (outcomes["fine"].violations, outcomes["fine"].status) == (0, "ok")


def test_report_counts_issues_not_rows(spark):
    sql = [q.RuleOutcome("bad_rows", "sql", "X", 40, "violated")]
    failures = spark.createDataFrame(
        [("f", T0, 1, "check_price_positive", "NON_POSITIVE_PRICE", "row_1"),
         ("f", T0, 2, "check_price_positive", "NON_POSITIVE_PRICE", "row_2")],
        "source_path string, file_modified timestamp, line_no int, rule_name string, error_type string, record_identifier string",
    )
    issues = q.collect_issues(spark, sql, failures)
    report = q.quality_report(issues, "quality-check", "landing/csv/", "2026-04-01T00:00:00Z").collect()
    assert len(report) == 1
    assert (report[0]["total_errors"], report[0]["sql_issues"], report[0]["record_issues"]) == (3, 1, 2)
    clean = q.collect_issues(spark, [q.RuleOutcome("ok", "sql", "X", 0, "ok")], failures.limit(0))
    assert q.quality_report(clean, "j", "p", "t").count() == 0


def test_python_record_rule_errors_stay_per_record(spark):
    df = landing(spark, [("f", i, str(i), "1", None, "o", "Books", p) for i, p in enumerate(["5", "boom", "-1"])])

    def positive(rec):
        if rec["price"] == "boom":
            raise ValueError("cannot read price")
        return {"error_type": "NON_POSITIVE_PRICE"} if float(rec["price"]) <= 0 else None

    got = sorted(
        (r["record_identifier"], r["error_type"]) for r in q.run_python_record_rules(df, {"positive": positive}).collect()
    )
    assert got == [("1", "PYTHON_DQ_ERROR"), ("2", "NON_POSITIVE_PRICE")]


def test_quarantine_writes_headed_csv(spark, tmp_path):
    df = landing(spark, [("f", 1, None, None, None, "1", "Books", "1"), ("f", 2, None, "2", None, "2", "Books", "1")])
    bad = df.filter(F.col("user_id").isNull())
    written = q.quarantine({"nulls": ("NULL_USER_ID", bad)}, str(tmp_path), "20260401000000")
    assert written == [("nulls", "null_user_id/20260401000000/", 1)]
    back = spark.read.option("header", True).csv(str(tmp_path / "null_user_id" / "20260401000000"))
    assert back.columns == df.columns and back.count() == 1
    pd.testing.assert_index_equal(pd.Index(back.columns), pd.Index(df.columns))


def test_rerunning_a_quarantine_run_does_not_duplicate(spark, tmp_path):
    df = landing(spark, [("f", 1, None, None, None, "1", "Books", "1"), ("f", 2, None, None, None, "2", "Books", "1")])
    bad = df.filter(F.col("user_id").isNull())
    for _ in range(2):
        q.quarantine({"a": ("NULL_USER_ID", bad), "b": ("NULL_USER_ID", bad.limit(1))}, str(tmp_path), "r1")
    back = spark.read.option("header", True).csv(str(tmp_path / "null_user_id" / "r1"))
    assert back.count() == 3


def test_clean_rules_write_no_quarantine_folder(spark, tmp_path):
    import os

    from segmentflow.plans.quality import run_quality_check

    df = landing(spark, [("f", 1, None, "1", "a@example.com", "1", "Books", "2")])
    rules = spark.createDataFrame(
        [
            ("nulls", "sql", "SELECT * FROM temp_data WHERE user_id IS NULL", "NULL_USER_ID", "d", True, 1),
            ("check_price_positive", "record", None, "NON_POSITIVE_PRICE", "d", True, 2),
            ("broken", "sql", "SELECT raise_error('boom') AS x FROM temp_data", "BOOM", "d", True, 3),
        ],
        "rule_name string, kind string, query string, error_type string, description string, enabled boolean, position int",
    )
    outcomes, written = run_quality_check(spark, df, rules, str(tmp_path))
    assert [(o.rule_name, o.violations, o.status) for o in outcomes] == [
        ("nulls", 0, "ok"), ("check_price_positive", 0, "ok"), ("broken", None, "error")
    ]
    assert written == [] and not os.path.exists(tmp_path / "quarantine" / "null_user_id")
