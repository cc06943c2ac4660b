"""Jobs that meet bad rules, ties, damaged files and awkward names.  All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from segmentflow.functions.text import price_fails
from segmentflow.operators import load as ld
from segmentflow.operators import profiling
from segmentflow.operators import quality as q
from segmentflow.plans import quality
from segmentflow.streaming.common import read_batches

RULES = "rule_name string, kind string, query string, error_type string, description string, enabled boolean, position int"


@pytest.fixture
def folder(spark, tmp_path):
    """Five landing rows and three SQL rules, two of one error type and one that fails at run time."""
    at = dt.datetime(2026, 3, 1)
    rows = [("a.csv", at, n, f"r{n}", user, None, "o1", "Books", "5", "1", None, None, at) for n, user in enumerate([None, None, "1", "2", "x"], 2)]
    schema = (
        "source_path string, file_modified timestamp, line_no int, id string, user_id string, email string, order_id string, "
        "product_category string, price string, quantity string, coupon_code string, comment string, ingested_at timestamp"
    )
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "landing_records.parquet"))
    rules = [
        ("no_user", "sql", "SELECT line_no FROM temp_data WHERE user_id IS NULL", "BAD_USER", "", True, 1),
        ("text_user", "sql", "SELECT line_no FROM temp_data WHERE user_id = 'x'", "BAD_USER", "", True, 2),
        ("broken", "sql", "SELECT CAST(user_id AS INT) AS n FROM temp_data", "BROKEN", "", True, 3),
        ("check_price_positive", "record", None, "NON_POSITIVE_PRICE", "", False, 4),
    ]
    spark.createDataFrame(rules, RULES).write.parquet(str(tmp_path / "quality_rules.parquet"))
    return str(tmp_path)


def test_rules_of_one_error_type_share_a_quarantine_folder(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    written = quality.quarantine_violations(spark, folder, out).collect()
    assert [(r["folder"], r["rows"]) for r in written] == [("bad_user/20260401000000/", 3)]
    kept = spark.read.option("header", True).csv(f"{out}/quarantine/bad_user/20260401000000")
    assert sorted(r["line_no"] for r in kept.collect()) == ["2", "3", "6"]


def test_a_rule_that_fails_while_running_leaves_the_others(spark, folder):
    got = sorted((r["rule_name"], r["error_type"], r["result"]) for r in quality.run_sql_rules(spark, folder).collect())
    assert [r[:2] for r in got] == [("broken", q.SQL_EXECUTION_ERROR), ("no_user", "BAD_USER"), ("no_user", "BAD_USER"), ("text_user", "BAD_USER")]
    statuses = {r["rule_name"]: r["status"] for r in quality.quality_check_run(spark, folder).collect()}
    assert statuses == {"no_user": "violated", "text_user": "violated", "broken": "error"}


def test_record_rules_run_whether_or_not_the_rule_set_enables_them(spark, folder):
    rows = spark.read.parquet(f"{folder}/landing_records.parquet")
    rows.withColumn("price", F.lit("0")).write.parquet(f"{folder}/second/landing_records.parquet")
    assert quality.run_record_rules(spark, f"{folder}/second").count() == 5


@pytest.mark.parametrize("job", [quality.quality_check_run, quality.quality_report])
def test_damaged_input_sends_a_critical_message_and_fails(spark, folder, tmp_path, job):
    table = f"{folder}/landing_records.parquet"
    for name in os.listdir(table):
        if name.endswith(".parquet"):
            path = os.path.join(table, name)
            data = bytearray(open(path, "rb").read())
            data[4 : len(data) // 3] = b"\xff" * (len(data) // 3 - 4)
            open(path, "wb").write(data)
            crc = os.path.join(table, f".{name}.crc")
            os.path.exists(crc) and os.remove(crc)
    out = str(tmp_path / "out")
    with pytest.raises(Exception):
        job(spark, folder, out)
    assert os.listdir(f"{out}/topic")


def test_a_number_followed_by_a_line_break_is_no_price(spark):
    prices = spark.createDataFrame([("5",), ("5\n",), (" 5 ",)], "price string")
    assert [r[0] for r in prices.select(price_fails("price")).collect()] == [False, True, False]


def test_latest_profile_prefers_the_larger_email_to_the_larger_age(spark):
    at = dt.datetime(2026, 3, 1)
    rows = [(1, 90, "F", True, "a@x.io", None, at), (1, 20, "F", True, "b@x.io", None, at), (1, 99, "F", None, None, None, at)]
    users = spark.createDataFrame(rows, "user_id long, age int, gender string, is_active boolean, email string, signup_date date, updated_at timestamp")
    assert [r["email"] for r in profiling.user_latest_profile(users).collect()] == ["b@x.io"]


def test_missing_batches_are_empty_and_unreadable_ones_an_error(spark, tmp_path):
    assert read_batches(spark, str(tmp_path / "none"), "n int").count() == 0
    with pytest.raises(Exception, match="nosuchscheme"):
        read_batches(spark, "nosuchscheme://host/table", "n int")
