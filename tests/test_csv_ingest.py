"""Landing CSV files loaded as they arrive equal the batch load of the same files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from segmentflow.operators import load as ld
from segmentflow.streaming import ingest


def write_text(path, text):
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_csv_files_stream_into_the_keyed_table(spark, tmp_path):
    # made-up landing files in two waves: a later file replaces keys, one file has a blank key
    folder = tmp_path / "csv"
    folder.mkdir()
    first = [
        write_text(folder / "a.csv", "id,user_id,email,price\n1,10,a@example.com,3\n2,11,b@example.com,4\n"),
        write_text(folder / "b.csv", "user_id,Email\n12,c@example.com\n"),
    ]
    for i, p in enumerate(first):
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
    root, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    ingest.start_csv_ingest(spark, str(folder), root, checkpoint, max_files_per_trigger=1).awaitTermination()
    second = [
        write_text(folder / "c.csv", "id,user_id,email,price,quantity\n3,10,new@example.com,5,2\n4,10,new2@example.com,6,1\n"),
        write_text(folder / "d.csv", "user_id,email\n ,x@example.com\n13,y@example.com\n"),
    ]
    for i, p in enumerate(second):
        os.utime(p, (1_700_000_100 + i, 1_700_000_100 + i))
    ingest.start_csv_ingest(spark, str(folder), root, checkpoint, max_files_per_trigger=1).awaitTermination()

    got = sorted(
        (os.path.basename(r["source_path"]), r["line_no"], r["user_id"], r["email"], r["quantity"])
        for r in ingest.current_target(spark, root).collect()
    )
    assert got == [
        ("a.csv", 3, "11", "b@example.com", None),
        ("b.csv", 2, "12", "c@example.com", None),
        ("c.csv", 2, "10", "new@example.com", "2"),
        ("c.csv", 3, "10", "new2@example.com", "1"),
    ]
    ledger = {os.path.basename(r["path"]): r["status"] for r in ingest.current_ledger(spark, root).collect()}
    assert ledger == {"a.csv": "processed", "b.csv": "processed", "c.csv": "processed", "d.csv": "error"}

    listed = spark.read.format("binaryFile").load(str(folder)).select("path", "_metadata.file_path", F.col("modificationTime").alias("modified"))
    arrivals, rows = ingest.read_landing_files(spark, listed.withColumnRenamed("file_path", "source_path"), str(tmp_path / "read"))
    files = arrivals.withColumn("is_latest", arrivals["path"].isNotNull())
    plan = ld.plan_loads(files, rows, prefix="file:")
    batch = sorted(
        (os.path.basename(r["source_path"]), r["line_no"], r["user_id"], r["email"], r["quantity"])
        for r in ld.apply_loads(spark, rows, plan).collect()
    )
    assert batch == got


def test_quoted_ragged_and_header_only_files_are_ingested(spark, tmp_path):
    # made-up landing files; the one with only a header is the oldest and brings its column first
    folder = tmp_path / "with blank"
    folder.mkdir()
    texts = {
        "c.csv": "user_id,email,coupon_code\n",
        "b.csv": 'user_id,email,comment\r\n10,a@example.com,"two\nlines, ""quoted"""\r\n11,b@example.com\r\n12,c@example.com,\r\n',
        "a.csv": "",
    }
    for n, (name, text) in enumerate(texts.items()):
        os.utime(write_text(folder / name, text), (1_700_000_000 + n, 1_700_000_000 + n))
    root = str(tmp_path / "table")
    ingest.start_csv_ingest(spark, str(folder), root, str(tmp_path / "checkpoint")).awaitTermination()
    got = sorted((r["line_no"], r["user_id"], r["comment"]) for r in ingest.current_target(spark, root).collect())
    assert got == [(2, "10", 'two\nlines, "quoted"'), (4, "12", None)]
    ledger = {os.path.basename(r["path"]): (r["load_order"], r["rows"]) for r in ingest.current_ledger(spark, root).collect()}
    assert ledger == {"c.csv": (1, 0), "b.csv": (2, 2)}  # the file source passes over files without a single byte
    rejected = spark.read.parquet(f"{root}/read/batch_id=0/rejected").collect()
    assert [(r["line_no"], r["rejected"]) for r in rejected] == [(3, "does not have 3 cells")]


def test_a_batch_shuffles_only_the_rows_of_its_files(spark):
    at = dt.datetime(2026, 3, 20)
    cells = ", ".join(f"{c} string" for c in ld.TEXT_COLUMNS)
    made_up = [("a.csv", at, n, *[str(n)] * len(ld.TEXT_COLUMNS)) for n in range(20)]
    rows = spark.createDataFrame(made_up, f"source_path string, file_modified timestamp, line_no int, {cells}")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        loaded = ld.apply_loads(spark, rows, [ld.FileDecision("a.csv", at, ["user_id"], 1)])
        plan = loaded._jdf.queryExecution().sparkPlan().toString()
        assert loaded.count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    by_file = [line for line in plan.splitlines() if "Join" in line and "LeftSemi" in line]
    assert by_file and all("BroadcastHashJoin" in line for line in by_file)


def test_a_batch_reads_the_landing_rows_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def comment(n):
        reads.add(1)
        return f"c{n}"

    at = F.lit("2026-03-01").cast("timestamp")
    cells = {c: F.lit(None).cast("string") for c in ld.TEXT_COLUMNS} | {"user_id": F.col("id").cast("string"), "comment": comment("id")}
    lines = spark.range(40).select(F.lit("a.csv").alias("source_path"), at.alias("file_modified"), F.col("id").cast("int").alias("line_no"), *[v.alias(c) for c, v in cells.items()])
    arrivals = spark.range(1).select(F.lit("a.csv").alias("path"), at.alias("modified"), F.array(F.lit("user_id"), F.lit("comment")).alias("header"))
    ingest.apply_arrivals(spark, arrivals, lines, str(tmp_path), 0, buckets=2)
    assert sorted(r["comment"] for r in ingest.current_target(spark, str(tmp_path)).collect()) == sorted(f"c{n}" for n in range(40))
    assert reads.value == 40
