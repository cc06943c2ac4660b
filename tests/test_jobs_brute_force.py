"""Jobs without reference SQL, checked against plain-Python recomputations."""

import os
import re
from collections import Counter

import numpy as np
import pytest

from segmentflow.operators import load as ld
from segmentflow.operators import segments as sg
from segmentflow.plans import loading, quality, segmentation
from tests.test_load import infer_python

TEXT = ["id", "user_id", "email", "order_id", "product_category", "price", "quantity", "coupon_code", "comment"]
ALLOWED = {"Electronics", "Books", "Clothing", "Home & Kitchen"}
PRICE_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
EMAIL_SQL_RE = re.compile(r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def records(spark, root):
    return [r.asDict() for r in spark.read.parquet(f"{root}/landing_records.parquet").collect()]


def price_ok(p):
    if p is None:
        return False
    t = p.strip(" ")
    if not PRICE_RE.match(t):
        return False
    v = float(t)
    return np.isfinite(v) and v > 0


def test_inferred_types_per_file(spark, root, records):
    files = ld.csv_files(spark.read.parquet(f"{root}/landing_files.parquet")).collect()
    want = set()
    for f in files:
        rows = [r for r in records if r["source_path"] == f["path"] and r["file_modified"] == f["modified"]]
        for h in f["header"]:
            c = h.lower()
            values = [r[c] for r in rows] if c in TEXT else []
            want.add((f["path"], h, infer_python(values)))
    got = {tuple(r) for r in loading.infer_column_types(spark, root).collect()}
    assert got == want


def test_detected_dataframe_types(spark, root, records):
    def is_number(t):
        return bool(PRICE_RE.match(t)) or t.lower() in ("nan", "+nan", "-nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")

    want = set()
    for c in TEXT:
        values = [None if r[c] in (None, "") else r[c] for r in records]
        present = [v for v in values if v is not None]
        nulls = len(values) - len(present)
        ints = all(re.match(r"^-?[0-9]+$", v.strip(" ")) and -(2**63) <= int(v.strip(" ")) < 2**63 for v in present)
        if nulls == 0 and values and ints:
            kind = "int64"
        elif all(is_number(v.strip(" ")) for v in present):
            kind = "float64"
        elif nulls == 0 and values and all(v in ("True", "False") for v in present):
            kind = "bool"
        else:
            kind = "object"
        want.add((c, kind, nulls))
    assert {tuple(r) for r in loading.detect_schema(spark, root).collect()} == want


def rule_counts(records):
    orders = Counter(r["order_id"] for r in records)
    return {
        "null_user_id_check": sum(r["user_id"] is None for r in records),
        "invalid_email_format_check": sum(r["email"] is not None and not EMAIL_SQL_RE.search(r["email"]) for r in records),
        "duplicate_order_id_check": sum(1 for n in orders.values() if n > 1),
        "check_product_category_valid": sum(r["product_category"] not in ALLOWED for r in records),
        "check_price_positive": sum(not price_ok(r["price"]) for r in records),
    }


def test_rule_outcomes_and_quarantine(spark, root, records, tmp_path):
    counts = rule_counts(records)
    outcomes = {r["rule_name"]: (r["violations"], r["status"]) for r in quality.quality_check_run(spark, root).collect()}
    for name, n in counts.items():
        assert outcomes[name] == (n, "violated" if n else "ok")
    assert outcomes["coupon_code_format_check"] == (None, "error")
    assert "legacy_status_check" not in outcomes

    out = str(tmp_path / "q")
    folders = {r["folder"]: r["rows"] for r in quality.quarantine_violations(spark, root, out).collect()}
    assert folders == {
        "null_user_id/20260401000000/": counts["null_user_id_check"],
        "invalid_email_format/20260401000000/": counts["invalid_email_format_check"],
        "duplicate_order_id/20260401000000/": counts["duplicate_order_id_check"],
        "invalid_product_category/20260401000000/": counts["check_product_category_valid"],
        "non_positive_price/20260401000000/": counts["check_price_positive"],
    }
    back = spark.read.option("header", True).csv(f"{out}/quarantine/null_user_id/20260401000000/")
    assert back.count() == counts["null_user_id_check"] and "source_path" in back.columns


def test_issues_and_report(spark, root, records):
    counts = rule_counts(records)
    record_issues = counts["check_product_category_valid"] + counts["check_price_positive"]
    issues = quality.collect_issues(spark, root)
    kinds = Counter(r["kind"] for r in issues.collect())
    assert kinds == {"sql": 3, "execution": 1, "record": record_issues}
    report = quality.quality_report(spark, root).collect()
    assert [(r["total_errors"], r["sql_issues"], r["record_issues"], r["execution_errors"]) for r in report] == [
        (4 + record_issues, 3, record_issues, 1)
    ]


def test_incremental_runs_split_the_files(spark, root):
    files = ld.csv_files(spark.read.parquet(f"{root}/landing_files.parquet")).collect()
    got = {(r["run"], r["path"]) for r in quality.incremental_quality_scan(spark, root).collect()}
    cutoff = np.datetime64("2026-03-16T00:00:00")
    want = {(1 if np.datetime64(f["modified"]) < cutoff else 2, f["path"]) for f in files}
    assert got == want


def test_daily_segments_label_every_row_with_its_nearest_centroid(spark, root, tmp_path):
    out = str(tmp_path / "daily")
    scored = segmentation.segment_users_daily(spark, root, out).toPandas()
    model, _ = sg.load_model(spark, f"{out}/model")
    vectors = spark.read.parquet(f"{out}/features").toPandas()
    assert len(scored) == len(vectors) == segmentation.ml_data_prep(spark, root).count()
    x = np.array(vectors["features"].tolist())
    c = np.array(model.centroids)
    d = np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
    assert sorted(zip(vectors["user_id"], d.argmin(axis=1))) == sorted(zip(scored["user_id"], scored["segment"]))
    assert np.allclose(sorted(d.min(axis=1)), sorted(scored["distance"]), atol=1e-9)
    assert list(np.bincount(scored["segment"], minlength=5)) == model.sizes
    preds = spark.read.json(f"{out}/predictions")
    assert sorted(preds.columns) == ["segment", "user_id"] and preds.count() == len(scored)


def test_segment_profile_against_python(spark, root):
    rows = segmentation.assigned_rows(spark, root, keep=("user_id", "age", "total_spend")).toPandas()
    got = {r["segment"]: r for r in segmentation.segment_profile(spark, root).collect()}
    for seg, part in rows.groupby("segment"):
        r = got[seg]
        assert r["rows"] == len(part) and r["users"] == part["user_id"].nunique()
        assert np.isclose(r["avg_age"], part["age"].dropna().mean())
        spend = part["total_spend"].dropna()
        assert np.isclose(r["avg_spend"], spend[~np.isnan(spend)].mean())
