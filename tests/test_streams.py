"""Job alerts and alarm states from streams whose rows arrive late or twice."""

import datetime as dt

from segmentflow.operators.monitoring import LOAD_JOBS
from segmentflow.streaming import jobs, metrics
from segmentflow.streaming.common import read_batches, stream_parquet

EVENTS = """event_id string, time timestamp, source string, detail_type string,
    detail struct<jobName: string, jobRunId: string, state: string, message: string>, received_at timestamp"""


def test_events_days_late_alert_once(spark, tmp_path):
    def deliver(*events):
        """Adds made-up events to the feed and runs the stream from its checkpoint to the end."""
        rows = [(name, at, "etl.jobs", "Job State Change", (job, f"run-{name}", state, "made up"), at) for name, at, job, state in events]
        spark.createDataFrame(rows, EVENTS).write.mode("append").parquet(f"{tmp_path}/feed")
        feed = stream_parquet(spark, f"{tmp_path}/feed", EVENTS)
        jobs.start_alert_stream(feed, f"{tmp_path}/alerts", f"{tmp_path}/quality", f"{tmp_path}/checkpoint").awaitTermination()

    job = LOAD_JOBS[0]
    now = dt.datetime(2026, 3, 20)
    deliver(("new", now, job, "FAILED"), ("good", now, job, "SUCCEEDED"))
    deliver(("newer", now + dt.timedelta(days=1), job, "TIMEOUT"), ("new", now, job, "FAILED"))
    deliver(("late", now - dt.timedelta(days=9), job, "FAILED"), ("good", now, job, "SUCCEEDED"))
    deliver(("late", now - dt.timedelta(days=9), job, "FAILED"), ("other", now, "unrelated", "FAILED"))
    alerts = read_batches(spark, f"{tmp_path}/alerts", "event_id string, message string, batch_id long").collect()
    assert sorted(r["event_id"] for r in alerts) == ["late", "new", "newer"]
    assert spark.read.parquet(f"{tmp_path}/quality").count() == 1


POINTS = """ts timestamp, namespace string, metric string, dimension_name string, dimension_value string,
    value double, unit string, received_at timestamp"""
SPECS = """alarm_name string, namespace string, metric string, dimension_name string, dimension_value string,
    statistic string, period_seconds int, comparison string, threshold double"""


def test_alarm_states_over_restarts(spark, tmp_path):
    series = ("functions", "Errors", "name", "loader")
    specs = spark.createDataFrame([("quick", *series, "Sum", 300, ">", 5.0), ("slow", *series, "Sum", 3600, ">", 12.0)], SPECS)
    start = dt.datetime(2026, 3, 20)

    def deliver(*points):
        """Adds made-up points, given as minutes and value, and returns all transitions so far."""
        rows = [(start + dt.timedelta(minutes=m), *series, v, "Count", start) for m, v in points]
        spark.createDataFrame(rows, POINTS).write.mode("append").parquet(f"{tmp_path}/feed")
        feed = stream_parquet(spark, f"{tmp_path}/feed", POINTS)
        metrics.start_alarm_stream(feed, specs, f"{tmp_path}/changes", f"{tmp_path}/checkpoint").awaitTermination()
        changes = metrics.emitted_transitions(spark, f"{tmp_path}/changes").collect()
        return sorted((r["alarm_name"], (r["window_start"] - start).seconds // 60, r["to_state"], r["value"]) for r in changes)

    assert deliver((1, 9.0), (6, 1.0), (11, None), (350, 1.0)) == []
    # Both points are almost six hours late; the second is a copy and counts once.
    assert deliver((7, 6.0), (7, 6.0), (16, float("nan")), (366, 0.0)) == [("quick", 0, "ALARM", 9.0)]
    # The hour closes with all its points; the state of five-minute periods outlives the restart.
    raised = [("quick", 0, "ALARM", 9.0), ("quick", 350, "OK", 1.0), ("slow", 0, "ALARM", 16.0), ("slow", 300, "OK", 1.0)]
    assert deliver((1200, 9.0)) == raised
    assert deliver((1201, 0.0)) == raised


def test_alarm_windows_are_computed_once_per_batch(spark, tmp_path, monkeypatch):
    """Each computation of the windows saves their state, so a second one could spoil it."""
    series = ("functions", "Errors", "name", "loader")
    specs = spark.createDataFrame([("quick", *series, "Sum", 300, ">", 5.0)], SPECS)
    at = dt.datetime(2026, 3, 20)
    spark.createDataFrame([(at, *series, 9.0, "Count", at)], POINTS).write.parquet(f"{tmp_path}/feed")  # a made-up point
    computed = {}
    write = metrics.write_batch

    def counted(df, root, batch_id):
        plan = df._jdf.queryExecution().analyzed().toString()  # a batch that is not read back stands there as LogicalRDD
        computed[batch_id] = computed.get(batch_id, 0) + ("LogicalRDD" in plan)
        write(df, root, batch_id)

    monkeypatch.setattr(metrics, "write_batch", counted)
    feed = stream_parquet(spark, f"{tmp_path}/feed", POINTS)
    metrics.start_alarm_stream(feed, specs, f"{tmp_path}/changes", f"{tmp_path}/checkpoint").awaitTermination()
    assert computed and set(computed.values()) == {1}
