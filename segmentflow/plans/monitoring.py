"""Monitoring jobs: metric rollups, alarms, job routing, alerts and job statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.operators import monitoring as mn
from segmentflow.session import new_run_dir
from segmentflow.sources.tables import ALARM_SPECS, JOB_EVENTS, METRIC_POINTS, read_table

GAP_START = "2026-03-01T00:00:00"
GAP_END = "2026-03-31T00:00:00"


def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, METRIC_POINTS)


def _specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ALARM_SPECS)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, JOB_EVENTS)


def function_metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute sum, average, maximum, minimum and count per metric series."""
    return mn.metric_rollup(_points(spark, root), 300)


def metric_sliding_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Function invocations over fifteen-minute windows sliding every five minutes."""
    return mn.sliding_rollup(_points(spark, root))


def evaluate_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Each alarm's statistic and state per period with data."""
    return mn.evaluate_alarms(_points(spark, root), _specs(spark, root))


def alarm_transitions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Alarm state changes, into alarm and back to OK; one notification per transition."""
    out = out or new_run_dir(spark, "alarm_transitions")
    transitions = mn.alarm_transitions(mn.evaluate_alarms(_points(spark, root), _specs(spark, root)))
    transitions.write.mode("errorifexists").parquet(f"{out}/transitions")
    transitions = spark.read.parquet(f"{out}/transitions")
    messages = transitions.select(
        F.format_string("Alarm %s: %s -> %s", "alarm_name", "from_state", "to_state").alias("subject"),
        F.to_json(F.struct(*transitions.columns)).alias("body"),
    )
    messages.write.mode("errorifexists").json(f"{out}/topic")
    return transitions


def alarm_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per alarm: how often it was evaluated and in alarm, how often it was raised, and
    its current state -- the dashboard line for each alarm."""
    evaluated = mn.evaluate_alarms(_points(spark, root), _specs(spark, root))
    return mn.alarm_summary(evaluated, mn.alarm_transitions(evaluated))


def alarm_data_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods of March 2026 in which each alarm's series had no usable data."""
    return mn.alarm_data_gaps(_points(spark, root), _specs(spark, root), GAP_START, GAP_END)


def job_event_routing(spark: SparkSession, root: str) -> DataFrame:
    """Load-job successes routed to the quality check and failures to alerts."""
    routed = mn.unique_events(mn.match_events(_events(spark, root)))
    return routed.select("event_id", "time", "job_name", "state", "route")


def job_failure_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """An alert message per failed, timed-out or stopped load job event, published to
    the notification topic."""
    out = out or new_run_dir(spark, "job_failure_alerts")
    alerts = mn.failure_alerts(mn.unique_events(mn.match_events(_events(spark, root))))
    alerts.write.mode("errorifexists").json(f"{out}/topic")
    return spark.read.schema("event_id string, message string").json(f"{out}/topic")


def job_state_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Running, succeeded and failed events per job and hour."""
    return mn.job_state_hourly(_events(spark, root))


def job_run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Start, end, final state and duration of every job run."""
    return mn.job_run_durations(_events(spark, root))


def job_success_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily success rate per job over finished runs."""
    return mn.success_rate_daily(mn.job_run_durations(_events(spark, root)))


def job_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per job, split by quiet gaps over thirty minutes."""
    return mn.activity_sessions(_events(spark, root), 1800)


def top_failure_messages(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent failure messages per job."""
    return mn.top_failure_messages(_events(spark, root), 5)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How late job events and metric points arrive, per table and day."""
    return mn.late_arrivals(_events(spark, root), _points(spark, root), 600)


# --- reference SQL (DuckDB dialect) stating what the jobs above return ------------------

# Usable points: identical rows once, null and NaN values dropped.
_POINTS = "(SELECT DISTINCT * FROM metric_points WHERE value IS NOT NULL AND NOT isnan(value))"

FIVE_MINUTE_ROLLUP_SQL = f"""
SELECT namespace, metric, dimension_name, dimension_value,
       to_timestamp((epoch_us(ts) // 300000000) * 300) AS window_start,
       SUM(value) AS sum, AVG(value) AS avg, MAX(value) AS max, MIN(value) AS min, COUNT(*) AS samples
FROM {_POINTS} GROUP BY ALL
"""

SLIDING_INVOCATIONS_SQL = f"""
WITH p AS (SELECT dimension_value, value, epoch_us(ts) // 300000000 AS slot
           FROM {_POINTS} WHERE namespace = 'functions' AND metric = 'Invocations')
SELECT dimension_value, to_timestamp((slot - k) * 300) AS window_start, SUM(value) AS invocations
FROM p, range(0, 3) t(k) GROUP BY ALL
"""

ALARM_EVALUATIONS_SQL = f"""
WITH j AS (
  SELECT s.alarm_name, s.statistic, s.comparison, s.threshold,
         to_timestamp((epoch_us(p.ts) // (s.period_seconds * 1000000)) * s.period_seconds) AS window_start, p.value
  FROM {_POINTS} p JOIN alarm_specs s USING (namespace, metric, dimension_name, dimension_value)),
g AS (
  SELECT alarm_name, window_start,
         CASE any_value(statistic) WHEN 'Sum' THEN SUM(value) WHEN 'Average' THEN AVG(value)
              WHEN 'Minimum' THEN MIN(value) WHEN 'Maximum' THEN MAX(value) END AS value,
         any_value(comparison) AS comparison, any_value(threshold) AS threshold
  FROM j GROUP BY alarm_name, window_start)
SELECT alarm_name, window_start, value,
       CASE WHEN (comparison = '>' AND value > threshold) OR (comparison = '<' AND value < threshold)
            THEN 'ALARM' ELSE 'OK' END AS state
FROM g
"""

ALARM_STATE_CHANGES_SQL = f"""
WITH e AS ({ALARM_EVALUATIONS_SQL}),
l AS (SELECT *, COALESCE(lag(state) OVER (PARTITION BY alarm_name ORDER BY window_start), 'OK') AS from_state FROM e)
SELECT alarm_name, window_start, from_state, state AS to_state, value FROM l WHERE from_state <> state
"""

ALARM_DATA_GAPS_SQL = f"""
WITH bounds AS (SELECT epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00') AS lo, epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') AS hi),
w AS (
  SELECT s.alarm_name, COUNT(DISTINCT epoch_us(p.ts) // (s.period_seconds * 1000000)) AS with_data
  FROM {_POINTS} p JOIN alarm_specs s USING (namespace, metric, dimension_name, dimension_value), bounds b
  WHERE epoch_us(p.ts) >= b.lo AND epoch_us(p.ts) < b.hi GROUP BY s.alarm_name)
SELECT s.alarm_name,
       CAST((b.hi - 1) // (s.period_seconds * 1000000) - b.lo // (s.period_seconds * 1000000) + 1 AS BIGINT) AS periods,
       COALESCE(w.with_data, 0) AS with_data,
       CAST((b.hi - 1) // (s.period_seconds * 1000000) - b.lo // (s.period_seconds * 1000000) + 1 AS BIGINT) - COALESCE(w.with_data, 0) AS missing
FROM alarm_specs s CROSS JOIN bounds b LEFT JOIN w USING (alarm_name)
"""

# Job events with redeliveries once.
_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM job_events)"

LOAD_JOB_ROUTES_SQL = f"""
SELECT event_id, time, detail.jobName AS job_name, detail.state AS state,
       CASE WHEN detail.state = 'SUCCEEDED' THEN 'quality_check' ELSE 'alert' END AS route
FROM {_EVENTS}
WHERE source = 'etl.jobs' AND detail_type = 'Job State Change'
  AND detail.jobName IN ('csv-load', 'replica-load')
  AND detail.state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'STOPPED')
"""

LOAD_JOB_ALERTS_SQL = f"""
SELECT event_id,
       'A data job has failed.' || chr(10) || chr(10) || 'Job Name: ' || detail.jobName || chr(10)
       || 'End State: ' || detail.state || chr(10) || 'Error Message: ' || COALESCE(detail.message, '') || chr(10) AS message
FROM {_EVENTS}
WHERE source = 'etl.jobs' AND detail_type = 'Job State Change'
  AND detail.jobName IN ('csv-load', 'replica-load') AND detail.state IN ('FAILED', 'TIMEOUT', 'STOPPED')
"""

HOURLY_JOB_STATES_SQL = f"""
SELECT detail.jobName AS job_name, to_timestamp((epoch_us(time) // 3600000000) * 3600) AS hour_start,
       COUNT(*) FILTER (WHERE detail.state = 'RUNNING') AS running,
       COUNT(*) FILTER (WHERE detail.state = 'SUCCEEDED') AS succeeded,
       COUNT(*) FILTER (WHERE detail.state IN ('FAILED', 'TIMEOUT', 'STOPPED')) AS failed
FROM {_EVENTS} WHERE source = 'etl.jobs' GROUP BY 1, 2
"""

JOB_RUNS_SQL = f"""
WITH e AS (SELECT event_id, time, detail.jobName AS job_name, detail.jobRunId AS run_id, detail.state AS state
           FROM {_EVENTS} WHERE source = 'etl.jobs'),
first_event AS (SELECT run_id, arg_min(job_name, (time, event_id)) AS job_name FROM e GROUP BY run_id),
started AS (SELECT run_id, MIN(time) AS started FROM e WHERE state = 'RUNNING' GROUP BY run_id),
ended AS (SELECT run_id, arg_min(time, (time, event_id)) AS ended, arg_min(state, (time, event_id)) AS final_state
          FROM e WHERE state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'STOPPED') GROUP BY run_id)
SELECT f.run_id AS job_run_id, f.job_name, s.started, d.ended, COALESCE(d.final_state, 'RUNNING') AS final_state,
       (epoch_us(d.ended) - epoch_us(s.started)) / 1e6 AS duration_s
FROM first_event f LEFT JOIN started s USING (run_id) LEFT JOIN ended d USING (run_id)
"""

DAILY_SUCCESS_RATE_SQL = f"""
SELECT job_name, CAST(timezone('UTC', ended) AS DATE) AS day, COUNT(*) AS finished,
       COUNT(*) FILTER (WHERE final_state = 'SUCCEEDED') AS succeeded,
       COUNT(*) FILTER (WHERE final_state = 'SUCCEEDED') / COUNT(*) AS rate
FROM ({JOB_RUNS_SQL}) WHERE ended IS NOT NULL GROUP BY 1, 2
"""

JOB_SESSIONS_SQL = f"""
WITH e AS (SELECT detail.jobName AS job_name, time, detail.state AS state FROM {_EVENTS} WHERE source = 'etl.jobs'),
g AS (SELECT *, CASE WHEN lag(time) OVER w IS NULL OR epoch_us(time) - epoch_us(lag(time) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS new_session
      FROM e WINDOW w AS (PARTITION BY job_name ORDER BY time)),
s AS (SELECT *, SUM(new_session) OVER (PARTITION BY job_name ORDER BY time ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT job_name, MIN(time) AS session_start, MAX(time) + INTERVAL 30 MINUTE AS session_end, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE state IN ('FAILED', 'TIMEOUT', 'STOPPED')) AS failures
FROM s GROUP BY job_name, session
"""

TOP_FAILURE_MESSAGES_SQL = f"""
WITH c AS (SELECT detail.jobName AS job_name, detail.message AS message, COUNT(*) AS events
           FROM {_EVENTS} WHERE detail.state IN ('FAILED', 'TIMEOUT', 'STOPPED') AND detail.message IS NOT NULL
           GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY job_name ORDER BY events DESC, message ASC) AS INTEGER) AS rank FROM c)
SELECT job_name, rank, message, events FROM r WHERE rank <= 5
"""

ALARM_SUMMARY_SQL = f"""
WITH e AS ({ALARM_EVALUATIONS_SQL}),
t AS ({ALARM_STATE_CHANGES_SQL})
SELECT e.alarm_name, COUNT(*) AS periods, COUNT(*) FILTER (WHERE e.state = 'ALARM') AS alarm_periods,
       COUNT(*) FILTER (WHERE e.state = 'ALARM') / COUNT(*) AS alarm_share,
       COALESCE(any_value(r.raised), 0) AS alarms_raised,
       arg_max(e.state, e.window_start) AS current_state, MAX(e.window_start) AS last_period
FROM e LEFT JOIN (SELECT alarm_name, COUNT(*) FILTER (WHERE to_state = 'ALARM') AS raised FROM t GROUP BY 1) r
  USING (alarm_name)
GROUP BY e.alarm_name
"""

LATE_ARRIVALS_SQL = """
WITH a AS (
  SELECT 'job_events' AS source_table, time AS t, received_at FROM job_events
  UNION ALL SELECT 'metric_points', ts, received_at FROM metric_points)
SELECT source_table, CAST(timezone('UTC', t) AS DATE) AS day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(t)) / 1e6 > 600) AS late_rows,
       MAX((epoch_us(received_at) - epoch_us(t)) / 1e6) AS max_late_s
FROM a GROUP BY 1, 2
"""
