"""Alarm transitions, retention bounds, sessions and the change feed's laws."""

import datetime as dt
import os

from pyspark.sql import functions as F

from segmentflow.functions.time import utc_timestamp
from segmentflow.operators import load as ld
from segmentflow.operators import monitoring as mn
from segmentflow.operators import replica as rp

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def test_transitions_into_alarm_and_back(spark):
    # made-up error counts of one function, one point per five-minute period
    sums = [0.0, 2.0, 1.0, 0.0]
    points = spark.createDataFrame(
        [(T0 + dt.timedelta(minutes=5 * i, seconds=10), "functions", "Errors", "fn", "a", s, "Count", T0) for i, s in enumerate(sums)],
        "ts timestamp, namespace string, metric string, dimension_name string, dimension_value string, value double, unit string, received_at timestamp",
    )
    specs = spark.createDataFrame(
        [("errs", "functions", "Errors", "fn", "a", "Sum", 300, ">", 0.0, 1)],
        "alarm_name string, namespace string, metric string, dimension_name string, dimension_value string, statistic string, period_seconds int, comparison string, threshold double, evaluation_periods int",
    )
    got = [(r["window_start"], r["from_state"], r["to_state"]) for r in mn.alarm_transitions(mn.evaluate_alarms(points, specs)).orderBy("window_start").collect()]
    assert got == [(T0 + dt.timedelta(minutes=5), "OK", "ALARM"), (T0 + dt.timedelta(minutes=15), "ALARM", "OK")]


def test_retention_bounds_are_inclusive(spark):
    as_of = dt.date(2026, 4, 1)
    rows = [(f"v{a}", "landing/csv/x.csv", dt.datetime.combine(as_of - dt.timedelta(days=a), dt.time(12)), None) for a in (29, 30, 729, 730)]
    files = spark.createDataFrame(rows, "version_id string, path string, modified timestamp, noncurrent_since timestamp")
    got = {r["version_id"]: (r["age_days"], r["action"]) for r in ld.retention_plan(files, "2026-04-01").collect()}
    assert got == {"v29": (29, "standard"), "v30": (30, "archive"), "v729": (729, "archive"), "v730": (730, "expire")}


def test_sessions_split_only_on_gaps_over_thirty_minutes(spark):
    # made-up job events at these minutes; the fifth is a failure
    minutes = [0, 30, 60, 91, 92, 200]
    events = spark.createDataFrame(
        [(f"e{i}", T0 + dt.timedelta(minutes=m), "etl.jobs", "Job State Change", ("csv-load", "r", "FAILED" if i == 4 else "RUNNING", None), T0)
         for i, m in enumerate(minutes)],
        "event_id string, time timestamp, source string, detail_type string, detail struct<jobName:string,jobRunId:string,state:string,message:string>, received_at timestamp",
    )
    got = sorted((r["session_start"], r["events"], r["failures"]) for r in mn.activity_sessions(events, 1800).collect())
    assert got == [(T0, 3, 0), (T0 + dt.timedelta(minutes=91), 2, 1), (T0 + dt.timedelta(minutes=200), 1, 0)]


def test_feed_order_does_not_matter(spark, data_dir):
    changes = spark.read.parquet(os.path.join(data_dir, "sf0.01", "account_changes.parquet"))
    straight = sorted(map(tuple, rp.apply_changes(changes).collect()))
    shuffled = changes.orderBy(F.rand(11)).repartition(7)
    assert sorted(map(tuple, rp.apply_changes(shuffled).collect())) == straight
    doubled = changes.unionByName(changes.sample(0.3, seed=5))
    assert sorted(map(tuple, rp.apply_changes(doubled).collect())) == straight


def test_unknown_keys_and_late_lower_seq(spark):
    """A made-up feed: a delete wins over a later-arriving lower seq; unknown keys."""
    schema = "seq bigint, op string, commit_ts timestamp, account_id bigint, account_name string, email string, balance decimal(12,2), tier string"
    feed = spark.createDataFrame(
        [
            (1, None, T0, 1, "a", None, None, "gold"),
            (5, "D", T0, 1, None, None, None, None),
            (3, "U", T0, 1, "late", None, None, None),
            (2, "U", T0, 2, "new", None, None, None),
            (4, "D", T0, 3, None, None, None, None),
        ],
        schema,
    )
    got = {r["account_id"]: (r["account_name"], r["seq"]) for r in rp.apply_changes(feed).collect()}
    assert got == {2: ("new", 2)}
    assert rp.point_in_time(feed, utc_timestamp("2026-02-01T00:00:00")).count() == 0


def test_compacted_change_stream_equals_batch(spark, tmp_path):
    from segmentflow.streaming import replica as stream_replica
    from segmentflow.streaming.common import stream_parquet

    schema = "seq bigint, op string, commit_ts timestamp, account_id bigint, account_name string, email string, balance decimal(12,2), tier string"
    # made-up change batches: inserts, an update, a delete, a late lower seq, a redelivery
    batches = [
        [(1, None, T0, 1, "a", None, None, "gold"), (2, None, T0, 2, "b", None, None, None)],
        [(5, "U", T0, 1, "a2", None, None, "gold"), (4, "D", T0, 2, None, None, None, None)],
        [(3, "U", T0, 2, "late", None, None, None), (5, "U", T0, 1, "a2", None, None, "gold")],
        [(6, "I", T0, 3, "c", None, None, None)],
    ]
    src = str(tmp_path / "src")
    all_rows = []
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        all_rows += rows
    stream = stream_parquet(spark, src, schema, max_files_per_trigger=1)
    stream_replica.start_apply_changes_stream(
        stream, str(tmp_path / "updates"), str(tmp_path / "chk"), snapshots_root=str(tmp_path / "snap"), compact_every=1
    ).awaitTermination()
    got = sorted(map(tuple, stream_replica.current_replica(spark, str(tmp_path / "updates"), str(tmp_path / "snap")).collect()))
    want = sorted(map(tuple, rp.apply_changes(spark.createDataFrame(all_rows, schema)).collect()))
    assert got == want and [r[0] for r in got] == [1, 3]
