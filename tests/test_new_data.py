"""Jobs on raw files, replicated tables and later data, against plain-Python recomputations."""

import csv
import datetime as dt
import io
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from segmentflow.operators import load as ld
from segmentflow.operators import segments as sg
from segmentflow.plans import loading, quality, replication, segmentation
from segmentflow.sources import files as fs
from tests.support import diff, spark_rows

CELLS = ld.TEXT_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(data_dir, request):
    return os.path.join(data_dir, request.param)


def test_records_of_landing_files_against_landing_rows(spark, root):
    known = {}
    for r in spark.read.parquet(f"{root}/landing_records.parquet").collect():
        known[r["source_path"], r["file_modified"], r["line_no"]] = tuple(r[c] or None for c in CELLS)
    want = Counter()
    for f in spark.read.parquet(f"{root}/landing_texts.parquet").collect():
        records = [r for r in csv.reader(io.StringIO(f["content"], newline="")) if r]
        header, seen = [c.lower() for c in records[0]] if records else [], set()
        for n, record in enumerate(records[1:], 2):
            seen.add(n)
            if len(record) != len(header):
                want[f["version_id"], f["path"], n, *[None] * 9, "ragged"] += 1
                continue
            cells = dict(zip(header, record))
            own = tuple(cells.get(c) or None for c in CELLS)
            other = known.get((f["path"], f["modified"], n), "none")
            want[f["version_id"], f["path"], n, *own, "extra" if other == "none" else "same" if own == other else "different"] += 1
        for path, modified, n in known:
            if (path, modified) == (f["path"], f["modified"]) and n not in seen:
                want[f["version_id"], f["path"], n, *[None] * 9, "missing"] += 1
    got = spark_rows(loading.landing_file_reads(spark, root))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("range_bytes", [7, 64, 1000])
def test_records_do_not_depend_on_the_ranges_read(spark, tmp_path, range_bytes):
    chosen = random.Random(range_bytes)  # made-up cells with quotes, commas and line breaks
    cells = ["1", "", "a b", "x,y", 'say ""so""', "two\nlines", "\n\n", "\r\n,", "é"]
    want = []
    for name in ("a.csv", "b.csv"):
        records = [["id", "note"]] + [chosen.choices(cells, k=2) for _ in range(60)]
        lines = [",".join(f'"{c}"' if set(c) & set('",\r\n') or chosen.random() < 0.3 else c for c in r) for r in records]
        (tmp_path / name).write_bytes(chosen.choice(["\n", "\r\n"]).join(lines).encode())
        kept = [r for r in csv.reader(io.StringIO((tmp_path / name).read_bytes().decode(), newline="")) if r]
        want += [(name, n, *[c or None for c in r]) for n, r in enumerate(kept[1:], 2)]
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, range_bytes)
        read = fs.read_csv_records(spark, str(tmp_path), ["id", "note"])
        got = [(os.path.basename(r["source_path"]), r["line_no"], r["id"], r["note"]) for r in read.collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(got, key=str) == sorted(want, key=str)


def test_quoted_line_breaks_and_ragged_records(spark, tmp_path):
    # made-up landing files with awkward cells
    (tmp_path / "a.csv").write_bytes(b'id,Comment\r\n1,"two\r\nlines, ""quoted"""\r\n\r\n2\r\n3, x ,y\r\n4, kept \r\n')
    (tmp_path / "b.csv").write_bytes(b'\n"comment"\n"a\n\nb"\nlast')
    (tmp_path / "empty.csv").write_bytes(b"")
    read = fs.read_csv_records(spark, str(tmp_path), ["id", "comment"])
    got = sorted((os.path.basename(r["source_path"]), r["line_no"], r["id"], r["comment"], r["rejected"] is not None) for r in read.collect())
    assert got == [
        ("a.csv", 2, "1", 'two\r\nlines, "quoted"', False),
        ("a.csv", 3, None, None, True),
        ("a.csv", 4, None, None, True),
        ("a.csv", 5, "4", " kept ", False),
        ("b.csv", 2, None, "a\n\nb", False),
        ("b.csv", 3, None, "last", False),
    ]


def test_python_rules_go_on_after_a_rule_raises(spark, root):
    def breaks(record):
        record.clear()
        raise KeyError

    rules = (quality.check_quantity_positive, quality.check_coupon_has_order)
    want = Counter()
    for r in spark.read.parquet(f"{root}/landing_records.parquet").collect():
        for rule in rules:
            try:
                error = rule(r.asDict())
            except ValueError:
                error = {"error_type": "PYTHON_DQ_ERROR"}
            if error:
                want[r["source_path"], r["line_no"], rule.__name__, error["error_type"]] += 1
    columns = ["source_path", "line_no", "rule_name", "error_type"]
    got = spark_rows(quality.python_record_rules(spark, root).select(*columns))
    assert got == want and {w[3] for w in want} == {"PYTHON_DQ_ERROR", "NON_POSITIVE_QUANTITY", "COUPON_WITHOUT_ORDER"}
    more = quality.python_record_rules(spark, root, (breaks, *rules))
    assert spark_rows(more.where("rule_name != 'breaks'").select(*columns)) == want
    assert more.where("description is null").count() == 0


def test_replicated_tables_hold_the_source_rows(spark, root):
    got = spark_rows(replication.replicate_tables(spark, root, "%ORDER%"))
    want = Counter()
    for name, table in (("ORDERS", "orders"), ("ORDER_ITEMS", "lineitem")):
        rows = spark.read.parquet(f"{root}/{table}.parquet")
        for n, c in enumerate(rows.columns, 1):
            want[name, c, n, rows.count(), rows.where(rows[c].isNull()).count()] += 1
    assert got == want


def test_new_rows_are_scored_by_the_saved_model_and_statistics(spark, root, tmp_path):
    scored = segmentation.score_new_data(spark, root, str(tmp_path / "run")).toPandas()
    rows = spark.read.parquet(str(tmp_path / "run" / "rows")).toPandas()
    new = pd.to_datetime(rows["record_updated_at"]) >= pd.Timestamp("2026-03-24")
    known = rows[~new]
    assert Counter(scored["record_id"]) == Counter(rows[new]["record_id"])
    levels = [sorted(known[c].dropna().unique()) + [None] for c in ("gender", "product_category")]
    recency = lambda t: (pd.Timestamp("2026-04-01") - pd.to_datetime(t["last_purchase_date"])).dt.days.astype(float)

    def features(t):
        columns = []
        for own, fitted in ((t["age"], known["age"]), (t["total_spend"], known["total_spend"]), (recency(t), recency(known))):
            fitted = fitted.astype(float)
            filled = fitted.fillna(fitted.mean())
            columns.append((own.astype(float).fillna(fitted.mean()) - fitted.mean()) / filled.std(ddof=0))
        for c, own in zip(("gender", "product_category"), levels):
            columns += [t[c].isna().astype(float) if level is None else (t[c] == level).astype(float) for level in own]
        return np.column_stack(columns)

    order = lambda ids, values: sorted(zip(ids, map(tuple, np.round(np.asarray(values, float), 6) + 0.0)))
    assert np.allclose(
        [v for _, v in order(scored["record_id"], scored["features"].tolist())], [v for _, v in order(rows[new]["record_id"], features(rows[new]))], atol=1e-5
    )
    model, stats = sg.load_model(spark, str(tmp_path / "run" / "model"))
    centroids = np.array(model.centroids)
    distance = np.linalg.norm(np.array(scored["features"].tolist())[:, None] - centroids[None], axis=2)
    assert (distance.argmin(axis=1) == scored["segment"]).all() and np.allclose(distance.min(axis=1), scored["distance"])
    nearest = np.linalg.norm(features(known)[:, None] - centroids[None], axis=2).argmin(axis=1)
    assert np.allclose([features(known)[nearest == n].mean(axis=0) for n in range(5)], centroids, atol=1e-6)

    stats.means["age"] += 100  # other statistics must give other results
    sg.save_model(model, stats, spark, str(tmp_path / "altered"))
    raw = spark.read.parquet(str(tmp_path / "run" / "rows")).where("record_updated_at >= '2026-03-24'")
    altered = sg.score_rows(raw, str(tmp_path / "altered"), keep=("record_id", "user_id"))
    assert spark_rows(altered.select("record_id", "distance")) != Counter(zip(scored["record_id"], scored["distance"]))


def test_daily_drift_equals_runs_made_day_by_day(spark, root):
    rows = segmentation.dated_rows(spark, root)
    rows = rows.withColumn("seen", segmentation.utc_date(segmentation.F.greatest("profile_updated_at", "record_updated_at")))
    assigned = segmentation.assigned_rows(spark, root, ("user_id", "seen"), rows).collect()

    def run(day):
        found = {}
        for r in assigned:
            if r["seen"] <= day:
                found[r["user_id"]] = min(found.get(r["user_id"], (9, 0)), (r["segment"], r["distance"]))
        return {user: best[0] for user, best in found.items()}

    want, before = Counter(), run(dt.date(2026, 3, 1))
    for n in range(2, 31):
        now = run(dt.date(2026, 3, n))
        both = [user for user in now if user in before]
        changed = sum(now[user] != before[user] for user in both)
        want[f"2026-03-{n:02d}", len(both), changed, float(f"{changed / len(both):.9g}") if both else None] += 1
        before = now
    got = spark_rows(segmentation.segment_drift(spark, root))
    assert got == want, diff(got, want)


def test_stored_lines_give_the_same_records(spark, tmp_path):
    # made-up file: quoted line breaks, an empty line inside and outside quotes, CRLF, an open quote at the end
    text = 'id,note\r\n1,a\r\n\r\n2,"b\n\nc ""d"""\n3,"e"\n\n"4\r\n",f\r\n5,"open\n6,g'
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(text, newline="")
    (tmp_path / "files" / "b.csv").write_text("")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (7, 1000):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            grouped = fs.csv_record_texts(spark, str(tmp_path / "files"))
            stored = fs.csv_record_texts(spark, str(tmp_path / "files"), f"{tmp_path}/lines{size}")
            got = sorted((r["record"], r["text"]) for r in stored.collect())
            assert got == sorted((r["record"], r["text"]) for r in grouped.collect())
            assert got == [(1, "id,note"), (2, "1,a"), (3, '2,"b\n\nc ""d"""'), (4, '3,"e"'), (5, '"4\r\n",f'), (6, '5,"open\n6,g')]
            assert spark.read.parquet(f"{tmp_path}/lines{size}").where("not whole").count() == 7  # only these are put together
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
