"""Type inference, upserts and the CSV load against a brute-force, file-by-file load."""

import datetime as dt
import math
import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segmentflow.functions import values as v
from segmentflow.operators import load as ld
from segmentflow.plans import loading


def infer(spark, values):
    df = spark.createDataFrame([(x,) for x in values], "cell string")
    return df.agg(*v.failure_counters(F.col("cell"))).select(v.type_from_counters().alias("t")).first()["t"]


@pytest.mark.parametrize(
    "values,expected",
    [
        (["1.5", "2.5"], "FLOAT"),
        (["7", "abc"], "VARCHAR(256)"),
        (["3000000000"], "BIGINT"),
        (["2147483647", "-2147483648"], "INTEGER"),
        ([" 12 ", "", None], "INTEGER"),
        (["2024-02-29"], "DATE"),
        (["2023-02-30"], "VARCHAR(256)"),
        (["north-east"], "VARCHAR(256)"),
        (["true", "FALSE"], "BOOLEAN"),
        (["1e3", "2"], "FLOAT"),
        (["NaN"], "VARCHAR(256)"),
        (["a" * 50], "VARCHAR(256)"),
        (["a" * 51], "VARCHAR(500)"),
        (["a" * 501], "TEXT"),
        ([None, ""], "VARCHAR(256)"),
        (["99999999999999999999"], "FLOAT"),
    ],
)
def test_type_ladder(spark, values, expected):
    assert infer(spark, values) == expected


def test_upsert_replaces_whole_rows(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    batch = spark.createDataFrame([(2, "c"), (2, "d"), (3, "e")], "k int, v string")
    got = sorted(map(tuple, ld.upsert(target, batch, "k").collect()), key=str)
    assert got == sorted([(1, "a"), (2, "c"), (2, "d"), (3, "e"), (None, "n")], key=str)
    assert sorted(map(tuple, ld.upsert(target, batch.limit(0), "k").collect()), key=str) == sorted(
        map(tuple, target.collect()), key=str
    )
    nulls = spark.createDataFrame([(1, None)], "k int, v string")
    assert [tuple(r) for r in ld.upsert(target.limit(1), nulls, "k").collect()] == [(1, None)]


def test_upsert_aligns_columns_by_name(spark):
    target = spark.createDataFrame([(1, "a", 1.0)], "k int, name string, bal double")
    batch = spark.createDataFrame([(2, 5.0, "m")], "k int, bal double, market string")
    out = ld.upsert(target, batch, "k")
    assert out.columns == ["k", "name", "bal", "market"]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 9)), max_size=12),
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 9)), max_size=8),
)
def test_upsert_is_idempotent(spark, target_rows, batch_rows):
    """Replaying a batch changes nothing; batch keys are never null (null keys never match)."""
    target = spark.createDataFrame(target_rows, "k int, v int")
    batch = spark.createDataFrame(batch_rows, "k int, v int")
    once = ld.upsert(target, batch, "k")
    twice = ld.upsert(once, batch, "k")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


# --- brute force --------------------------------------------------------------------

INT_RE = re.compile(r"^-?[0-9]+$")
FLOAT_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def fits(value, type_name):
    t = value.strip(" ")
    if type_name in ("INTEGER", "BIGINT"):
        bound = 2**31 if type_name == "INTEGER" else 2**63
        return bool(INT_RE.match(t)) and -bound <= int(t) < bound
    if type_name == "FLOAT":
        return bool(FLOAT_RE.match(t)) and math.isfinite(float(t))
    if type_name == "BOOLEAN":
        return t.lower() in ("true", "false")
    if type_name == "DATE":
        if not DATE_RE.match(t):
            return False
        try:
            dt.datetime.strptime(t, "%Y-%m-%d")
            return True
        except ValueError:
            return False
    if type_name.startswith("VARCHAR("):
        return len(value) <= int(type_name[8:-1])
    return True


def infer_python(values):
    present = [x for x in values if x is not None and x != ""]
    if not present:
        return "VARCHAR(256)"
    for t in ("INTEGER", "BIGINT", "FLOAT", "BOOLEAN", "DATE"):
        if all(fits(x, t) for x in present):
            return t
    longest = max(len(x) for x in present)
    return "VARCHAR(256)" if longest <= 50 else "VARCHAR(500)" if longest <= 500 else "TEXT"


def brute_force_load(files, records):
    """Apply files one by one, exactly as the load is specified."""
    target_types, target_order, table, ledger = {}, [], [], {}
    for f in sorted(files, key=lambda f: (f["modified"], f["path"])):
        rows = [r for r in records if r["source_path"] == f["path"] and r["file_modified"] == f["modified"]]
        header = [h.lower() for h in f["header"]]
        bad = sum(1 for r in rows if r["user_id"] is None or r["user_id"].strip(" ") == "")
        ok = bad == 0
        if ok:
            for c in header:
                if c in target_types and c in ld.TEXT_COLUMNS:
                    if any(r[c] not in (None, "") and not fits(r[c], target_types[c]) for r in rows):
                        ok = False
                        break
        ledger[f["path"]] = ("processed" if ok else "error", len(rows), bad)
        if not ok:
            continue
        for c in header:
            if c not in target_types:
                target_types[c] = infer_python([r.get(c) for r in rows]) if c in ld.TEXT_COLUMNS else "VARCHAR(256)"
                target_order.append((c, f["path"]))
        keys = {r["user_id"].strip(" ") for r in rows}
        table = [t for t in table if t["user_id"] not in keys]
        for r in rows:
            row = dict(r)
            row["user_id"] = r["user_id"].strip(" ")
            table.append(row)
    return table, [(i + 1, c, target_types[c], p) for i, (c, p) in enumerate(target_order)], ledger


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_csv_load_matches_file_by_file_load(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    files = [r.asDict() for r in ld.csv_files(spark.read.parquet(f"{root}/landing_files.parquet")).collect()]
    records = [r.asDict() for r in spark.read.parquet(f"{root}/landing_records.parquet").collect()]
    table, schema, ledger = brute_force_load(files, records)

    cols = ["source_path", "line_no", "user_id", "id", "email", "order_id", "product_category", "price", "quantity", "coupon_code", "comment"]
    got = sorted(tuple(r) for r in loading.csv_upsert_load(spark, root).select(*cols).collect())
    want = sorted(tuple(t[c] for c in cols) for t in table)
    assert got == want
    assert [tuple(r) for r in loading.evolved_schema(spark, root).orderBy("position").collect()] == schema
    routed = {r["path"]: (r["status"], r["rows"], r["bad_key_rows"]) for r in loading.file_routing_ledger(spark, root).collect()}
    assert routed == ledger


def test_cast_failures_count_values_outside_final_types(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = loading.plan(spark, root)
    types = plan.column_types()
    files = {(r["path"], r["modified"]): r["header"] for r in ld.csv_files(spark.read.parquet(f"{root}/landing_files.parquet")).collect()}
    records = spark.read.parquet(f"{root}/landing_records.parquet").collect()
    want = {}
    for r in records:
        header = files.get((r["source_path"], r["file_modified"]))
        if header is None:
            continue
        for h in header:
            c = h.lower()
            if c in types and c in ld.TEXT_COLUMNS and r[c] not in (None, "") and not fits(r[c], types[c]):
                want[(r["source_path"], h)] = want.get((r["source_path"], h), 0) + 1
    got = {(r["path"], r["column"]): r["failures"] for r in plan.cast_failures(spark).collect()}
    assert got == want


def test_conformed_table_casts_each_column_to_its_type(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = loading.plan(spark, root)
    typed = loading.conformed_user_data(spark, root)
    raw = loading.csv_upsert_load(spark, root)
    assert typed.count() == raw.count()
    spark_types = {"INTEGER": "int", "BIGINT": "bigint", "FLOAT": "double", "BOOLEAN": "boolean", "DATE": "date"}
    fields = dict((f.name, f.dataType.simpleString()) for f in typed.schema.fields)
    for c in plan.columns:
        assert fields[c.name] == spark_types.get(c.type, "string")
    numeric = [c.name for c in plan.columns if c.type in ("INTEGER", "BIGINT")]
    for name in numeric:
        lost = raw.filter(F.col(name).isNotNull() & (F.col(name) != "")).count() - typed.filter(F.col(name).isNotNull()).count()
        assert lost == 0


def test_schema_ddl_builds_the_evolved_table(spark, tmp_path):
    plan = ld.LoadPlan(
        columns=[
            ld.TargetColumn(1, "user_id", "VARCHAR(256)", "a.csv"),
            ld.TargetColumn(2, "id", "BIGINT", "a.csv"),
            ld.TargetColumn(3, "quantity", "INTEGER", "b.csv"),
            ld.TargetColumn(4, "signup", "DATE", "c.csv"),
        ]
    )
    statements = ld.schema_ddl(plan, "ddl_check", str(tmp_path / "t"))
    assert len(statements) == 3 and statements[0].startswith("CREATE TABLE ddl_check")
    ld.apply_schema(spark, plan, "ddl_check", str(tmp_path / "t"))
    table = spark.table("ddl_check")
    assert [(f.name, f.dataType.simpleString()) for f in table.schema.fields] == [
        ("user_id", "string"), ("id", "bigint"), ("quantity", "int"), ("signup", "date")
    ]
    props = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES ddl_check").collect()}
    assert props["primary_key"] == "user_id"
    spark.sql("DROP TABLE ddl_check")
