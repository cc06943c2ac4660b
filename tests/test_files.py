"""File sources and sinks: header-grouped CSV reads, matrices, predictions, inventories."""

import os

from pyspark.sql import functions as F

from segmentflow.sources import files as fs


def write_text(path, text):
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_csv_files_with_different_headers_align_by_name(spark, tmp_path):
    # made-up landing files: one with an id column, one older layout without it
    folder = tmp_path / "csv"
    folder.mkdir()
    write_text(folder / "new.csv", 'id,user_id,Email,price\n1,10,a@example.com,"1,299.00"\n2,11,"say ""hi""",3\n')
    write_text(folder / "old.csv", "user_id,email\n12,b@example.com\n")
    headers = fs.read_headers(spark, str(folder))
    got = {os.path.basename(r["source_path"]): r["header"] for r in headers.collect()}
    assert got == {"new.csv": ["id", "user_id", "Email", "price"], "old.csv": ["user_id", "email"]}
    rows = fs.read_csv_by_header(spark, headers)
    table = {r["user_id"]: (r["id"], r["email"], r["price"]) for r in rows.collect()}
    assert table == {
        "10": ("1", "a@example.com", "1,299.00"),
        "11": ("2", 'say "hi"', "3"),
        "12": (None, "b@example.com", None),
    }


def test_matrix_round_trip_by_position(spark, tmp_path):
    df = spark.createDataFrame([(1, 0.1, -2.5), (2, 1e-12, 3.0)], "user_id int, a double, b double")
    path = str(tmp_path / "matrix")
    fs.write_matrix(df, ["a", "b"], path)
    text = spark.read.text(path).collect()
    assert all("," in r["value"] and not r["value"].startswith("a") for r in text)
    back = sorted(tuple(r) for r in fs.scan_matrix(spark, path, 2).collect())
    assert back == sorted([(0.1, -2.5), (1e-12, 3.0)])


def test_predictions_are_json_lines_of_key_and_label(spark, tmp_path):
    df = spark.createDataFrame([(1, 3, 0.5)], "user_id bigint, segment int, distance double")
    path = str(tmp_path / "pred")
    fs.write_predictions(df, path)
    back = spark.read.json(path).collect()
    assert [r.asDict() for r in back] == [{"segment": 3, "user_id": 1}]


def test_inventory_lists_files_without_reading_them(spark, tmp_path):
    write_text(tmp_path / "a.csv", "x\n1\n")
    write_text(tmp_path / "b.txt", "y\n")
    inv = fs.file_inventory(spark, str(tmp_path), "*.csv")
    rows = inv.collect()
    assert [(r["file_name"], r["size_bytes"]) for r in rows] == [("a.csv", 4)]
    assert "content" not in inv.columns


def test_summary_reports_count_schema_and_first_rows(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "n int")
    summary = fs.summarize(df, ["n"], 2)
    assert summary["rows"] == 3 and summary["first"] == [{"n": 1}, {"n": 2}]
    assert "n:int" in summary["schema"]
    assert df.agg(F.count("n")).first()[0] == 3


def test_replicate_tables_by_glob(spark, tmp_path):
    from segmentflow.sources.replica import replicate_tables

    src = tmp_path / "replica"
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string").write.parquet(str(src / "sales" / "customers"))
    spark.createDataFrame([(1, 9.5)], "id int, total double").write.parquet(str(src / "sales" / "orders"))
    spark.createDataFrame([(1,)], "id int").write.parquet(str(src / "sales" / "audit_log"))
    counts = replicate_tables(spark, str(src), "sales", str(tmp_path / "target"), "[co]*")
    assert sorted(map(tuple, counts.collect())) == [("customers", 2), ("orders", 1)]
    assert spark.read.parquet(str(tmp_path / "target" / "sales" / "customers")).count() == 2


def test_replica_folder_merges_evolved_schemas(spark, tmp_path):
    from segmentflow.sources.replica import scan_replica

    folder = tmp_path / "replica" / "crm" / "accounts"
    spark.createDataFrame([(1, "a")], "id int, name string").write.parquet(str(folder))
    spark.createDataFrame([(2, "b", "gold")], "id int, name string, tier string").write.mode("append").parquet(str(folder))
    got = sorted(tuple(r) for r in scan_replica(spark, str(tmp_path / "replica"), "crm", "accounts").select("id", "name", "tier").collect())
    assert got == [(1, "a", None), (2, "b", "gold")]


def test_catalog_query_and_partitioned_extract(spark, tmp_path):
    from segmentflow.sources.replica import scan_query

    spark.createDataFrame([(1, "x"), (2, "y")], "n int, k string").createOrReplaceTempView("query_source")
    result = scan_query(spark, "SELECT k, n * 10 AS m FROM query_source WHERE n > 1")
    assert [tuple(r) for r in result.collect()] == [("y", 20)]
    path = fs.write_parquet(spark.table("query_source"), str(tmp_path / "extract"), partition_by=["k"])
    assert sorted(p.name for p in (tmp_path / "extract").iterdir() if p.name.startswith("k=")) == ["k=x", "k=y"]
    pruned = spark.read.parquet(path).filter("k = 'y'")
    assert "PartitionFilters: [isnotnull(k" in pruned._jdf.queryExecution().executedPlan().toString()
