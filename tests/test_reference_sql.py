"""Each job with an exact answer against the reference SQL written beside it."""

import os

import pytest

from segmentflow.plans import loading, monitoring, quality, replication
from tests.support import diff, duck, duck_rows, spark_rows

FOLDERS = ["sf0.01", "odd"]


ZONED = [
    (quality.quality_daily_trend, quality.DAILY_VIOLATIONS_SQL),
    (loading.retention_plan, loading.RETENTION_LABELS_SQL),
    (replication.replica_change_stats, replication.CHANGES_PER_DAY_SQL),
    (replication.replica_point_in_time, replication.ACCOUNTS_AT_MID_MONTH_SQL),
    (monitoring.function_metric_rollup, monitoring.FIVE_MINUTE_ROLLUP_SQL),
    (monitoring.job_state_hourly, monitoring.HOURLY_JOB_STATES_SQL),
    (monitoring.job_success_rate_daily, monitoring.DAILY_SUCCESS_RATE_SQL),
    (monitoring.alarm_data_gaps, monitoring.ALARM_DATA_GAPS_SQL),
    (monitoring.late_arrival_report, monitoring.LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("job,sql", ZONED, ids=[c[0].__name__ for c in ZONED])
def test_days_and_windows_are_utc_whatever_the_session_zone(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "sf0.01")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark_rows(job(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    want = duck_rows(duck(root), sql)
    assert got == want, diff(got, want)
