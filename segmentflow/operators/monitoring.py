"""Monitoring: metric rollups, alarm evaluation and transitions, job event routing,
alerts and job statistics.

Periods are epoch-aligned, half-open UTC windows computed from microseconds, so results
do not depend on the session time zone.  Alarm specs are a small configuration table, which
Spark broadcasts when their measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentflow.functions.time import MICROS_PER_SECOND, seconds_between, utc_date, utc_micros, window_start

SERIES = ("namespace", "metric", "dimension_name", "dimension_value")
TERMINAL_STATES = ("SUCCEEDED", "FAILED", "TIMEOUT", "STOPPED")
FAILURE_STATES = ("FAILED", "TIMEOUT", "STOPPED")
LOAD_JOBS = ("csv-load", "replica-load")
JOB_SOURCE = "etl.jobs"
STATE_CHANGE = "Job State Change"

# Alert text for a failed load job; the job name, end state and error message are filled in.
ALERT_TEMPLATE = "A data job has failed.\n\nJob Name: %s\nEnd State: %s\nError Message: %s\n"


# --- metrics ---------------------------------------------------------------------------


def usable_points(points: DataFrame) -> DataFrame:
    """Metric points with identical rows once and null or NaN values dropped."""
    return points.filter(F.col("value").isNotNull() & ~F.isnan("value")).dropDuplicates()


def metric_rollup(points: DataFrame, period_seconds: int = 300) -> DataFrame:
    """Sum, average, maximum, minimum and sample count per series and period."""
    return (
        usable_points(points)
        .groupBy(*SERIES, window_start("ts", period_seconds).alias("window_start"))
        .agg(
            F.sum("value").alias("sum"),
            F.avg("value").alias("avg"),
            F.max("value").alias("max"),
            F.min("value").alias("min"),
            F.count("value").alias("samples"),
        )
    )


def sliding_rollup(
    points: DataFrame,
    namespace: str = "functions",
    metric: str = "Invocations",
    size: str = "900 seconds",
    slide: str = "300 seconds",
) -> DataFrame:
    """Sum of one metric per dimension value over sliding windows."""
    selected = usable_points(points.filter((F.col("namespace") == namespace) & (F.col("metric") == metric)))
    return selected.groupBy("dimension_value", F.window("ts", size, slide).alias("w")).agg(
        F.sum("value").alias("invocations")
    ).select("dimension_value", F.col("w.start").alias("window_start"), "invocations")


def spec_points(points: DataFrame, specs: DataFrame) -> DataFrame:
    """Usable points of each alarm's series with the alarm's fields and window start.

    The join with the specs runs first, so only points of alarmed series reach the shuffle
    that drops identical rows.
    """
    valid = points.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    joined = valid.join(specs, list(SERIES), "inner").dropDuplicates([*points.columns, "alarm_name"])
    return joined.withColumn("window_start", window_start("ts", F.col("period_seconds")))


def statistic_value(statistic: str = "statistic") -> F.Column:
    s = F.col(statistic)
    return (
        F.when(s == "Sum", F.sum("value"))
        .when(s == "Average", F.avg("value"))
        .when(s == "Minimum", F.min("value"))
        .when(s == "Maximum", F.max("value"))
        .when(s == "SampleCount", F.count("value").cast("double"))
    )


def alarm_state(value: F.Column, comparison: F.Column, threshold: F.Column) -> F.Column:
    breach = (
        F.when(comparison == ">", value > threshold)
        .when(comparison == ">=", value >= threshold)
        .when(comparison == "<", value < threshold)
        .when(comparison == "<=", value <= threshold)
    )
    return F.when(F.coalesce(breach, F.lit(False)), F.lit("ALARM")).otherwise(F.lit("OK"))


def evaluate_alarms(points: DataFrame, specs: DataFrame) -> DataFrame:
    """Per alarm and period with data: the statistic's value and 'ALARM' or 'OK'."""
    joined = spec_points(points, specs)
    grouped = joined.groupBy("alarm_name", "statistic", "comparison", "threshold", "window_start").agg(
        statistic_value().alias("value")
    )
    return grouped.select(
        "alarm_name",
        "window_start",
        "value",
        alarm_state(F.col("value"), F.col("comparison"), F.col("threshold")).alias("state"),
    )


def alarm_transitions(evaluated: DataFrame, initial: str = "OK") -> DataFrame:
    """Rows where an alarm's state differs from its previous period's (starting at
    ``initial``); periods without data keep the state.  One window per alarm, over its
    evaluated periods -- their number grows with the time span, not the data volume."""
    w = Window.partitionBy("alarm_name").orderBy("window_start")
    prev = F.lag("state", 1, initial).over(w)
    return (
        evaluated.withColumn("from_state", prev)
        .filter(F.col("from_state") != F.col("state"))
        .select("alarm_name", "window_start", "from_state", F.col("state").alias("to_state"), "value")
    )


def alarm_data_gaps(points: DataFrame, specs: DataFrame, start: str, end: str) -> DataFrame:
    """Per alarm: windows covering [start, end), windows with usable data, and missing."""
    lo, hi = utc_micros(start), utc_micros(end)
    inside = points.filter(
        (F.unix_micros("ts") >= F.lit(lo)) & (F.unix_micros("ts") < F.lit(hi))
    )
    with_data = (
        spec_points(inside, specs)
        .groupBy("alarm_name")
        .agg(F.countDistinct("window_start").alias("with_data"))
    )
    period = F.col("period_seconds").cast("long") * MICROS_PER_SECOND
    periods = F.floor(F.lit(hi - 1) / period) - F.floor(F.lit(lo) / period) + 1
    return (
        specs.select("alarm_name", periods.cast("bigint").alias("periods"))
        .join(with_data, "alarm_name", "left")
        .select(
            "alarm_name",
            "periods",
            F.coalesce("with_data", F.lit(0)).cast("bigint").alias("with_data"),
        )
        .withColumn("missing", F.col("periods") - F.col("with_data"))
    )


def alarm_summary(evaluated: DataFrame, transitions: DataFrame) -> DataFrame:
    """Per alarm: periods evaluated, periods in alarm, their share, transitions into alarm,
    and the state and time of its latest evaluated period."""
    periods = evaluated.groupBy("alarm_name").agg(
        F.count(F.lit(1)).alias("periods"),
        F.count_if(F.col("state") == "ALARM").alias("alarm_periods"),
        F.max(F.struct("window_start", "state")).alias("_last"),
    )
    raised = transitions.groupBy("alarm_name").agg(F.count_if(F.col("to_state") == "ALARM").alias("alarms_raised"))
    return periods.join(raised, "alarm_name", "left").select(
        "alarm_name",
        "periods",
        "alarm_periods",
        (F.col("alarm_periods") / F.col("periods")).alias("alarm_share"),
        F.coalesce("alarms_raised", F.lit(0)).cast("bigint").alias("alarms_raised"),
        F.col("_last.state").alias("current_state"),
        F.col("_last.window_start").alias("last_period"),
    )


# --- job events ------------------------------------------------------------------------


def unique_events(events: DataFrame) -> DataFrame:
    """Redelivered events (same ``event_id``) once."""
    return events.dropDuplicates(["event_id"])


def flat_events(events: DataFrame) -> DataFrame:
    return events.select(
        "event_id",
        "time",
        "source",
        "detail_type",
        F.col("detail.jobName").alias("job_name"),
        F.col("detail.jobRunId").alias("job_run_id"),
        F.col("detail.state").alias("state"),
        F.col("detail.message").alias("message"),
    )


def match_events(
    events: DataFrame,
    sources: Sequence[str] = (JOB_SOURCE,),
    detail_types: Sequence[str] = (STATE_CHANGE,),
    jobs: Sequence[str] = LOAD_JOBS,
    success: Sequence[str] = ("SUCCEEDED",),
    failure: Sequence[str] = FAILURE_STATES,
) -> DataFrame:
    """Events that match the rule (a conjunction of exact membership tests), with a route:
    'quality_check' for successes, 'alert' for failures."""
    flat = flat_events(events)
    route = F.when(F.col("state").isin(list(success)), "quality_check").when(
        F.col("state").isin(list(failure)), "alert"
    )
    matched = flat.filter(
        F.col("source").isin(list(sources))
        & F.col("detail_type").isin(list(detail_types))
        & F.col("job_name").isin(list(jobs))
    ).withColumn("route", route)
    return matched.filter(F.col("route").isNotNull())


def failure_alerts(routed: DataFrame) -> DataFrame:
    """An alert message per event routed to 'alert'; a null message is written empty."""
    return routed.filter(F.col("route") == "alert").select(
        "event_id",
        F.format_string(ALERT_TEMPLATE, "job_name", "state", F.coalesce("message", F.lit(""))).alias("message"),
    )


def job_state_hourly(events: DataFrame, source: str = JOB_SOURCE) -> DataFrame:
    """Running, succeeded and failed state events per job and UTC hour."""
    flat = flat_events(unique_events(events.filter(F.col("source") == source)))
    return flat.groupBy("job_name", window_start("time", 3600).alias("hour_start")).agg(
        F.count_if(F.col("state") == "RUNNING").alias("running"),
        F.count_if(F.col("state") == "SUCCEEDED").alias("succeeded"),
        F.count_if(F.col("state").isin(list(FAILURE_STATES))).alias("failed"),
    )


def job_run_durations(events: DataFrame, source: str = JOB_SOURCE) -> DataFrame:
    """Per job run: job name, first RUNNING time, first terminal time and state, duration.

    Every field is a min over structs, so runs are partially aggregated before the
    shuffle whatever their size.
    """
    flat = flat_events(unique_events(events.filter(F.col("source") == source)))
    terminal = F.col("state").isin(list(TERMINAL_STATES))
    runs = flat.groupBy("job_run_id").agg(
        F.min(F.struct("time", "event_id", "job_name")).alias("_first"),
        F.min(F.when(F.col("state") == "RUNNING", F.col("time"))).alias("started"),
        F.min(F.when(terminal, F.struct("time", "event_id", "state"))).alias("_end"),
    )
    return runs.select(
        "job_run_id",
        F.col("_first.job_name").alias("job_name"),
        "started",
        F.col("_end.time").alias("ended"),
        F.coalesce(F.col("_end.state"), F.lit("RUNNING")).alias("final_state"),
        seconds_between("started", F.col("_end.time")).alias("duration_s"),
    )


def success_rate_daily(runs: DataFrame) -> DataFrame:
    """Finished runs, succeeded runs and their ratio per job and UTC day of the end."""
    finished = runs.filter(F.col("ended").isNotNull())
    return (
        finished.groupBy("job_name", utc_date("ended").alias("day"))
        .agg(F.count(F.lit(1)).alias("finished"), F.count_if(F.col("final_state") == "SUCCEEDED").alias("succeeded"))
        .withColumn("rate", F.col("succeeded") / F.col("finished"))
    )


def activity_sessions(events: DataFrame, gap_seconds: int = 1800, source: str = JOB_SOURCE) -> DataFrame:
    """Per job, sessions of events separated by quiet gaps longer than ``gap_seconds``.

    Events are first summarised per job and gap-sized bucket (first and last time,
    counts): no gap longer than the bucket can lie inside one, so sessions only break
    between buckets.  The ordered pass then runs over the buckets, whose number grows
    with the time span rather than with the number of events.
    """
    flat = flat_events(unique_events(events.filter(F.col("source") == source)))
    bucket = F.floor(F.unix_micros("time") / F.lit(gap_seconds * MICROS_PER_SECOND))
    buckets = flat.groupBy("job_name", bucket.alias("_bucket")).agg(
        F.min("time").alias("_first"),
        F.max("time").alias("_last"),
        F.count(F.lit(1)).alias("_events"),
        F.count_if(F.col("state").isin(list(FAILURE_STATES))).alias("_failures"),
    )
    w = Window.partitionBy("job_name").orderBy("_bucket")
    gap = seconds_between(F.lag("_last").over(w), F.col("_first"))
    starts = buckets.withColumn("_new", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0))
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("job_name", "_session").agg(
        F.min("_first").alias("session_start"),
        (F.max("_last") + F.make_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.sum("_events").alias("events"),
        F.sum("_failures").alias("failures"),
    ).drop("_session")


def top_failure_messages(events: DataFrame, n: int = 5, salt_buckets: int = 64) -> DataFrame:
    """The ``n`` most frequent failure messages per job (ties by message).

    Counts are partial aggregates; the ranking is done first within hash buckets of the
    message and then over the bucket winners, so no job's distinct messages meet in one
    task.
    """
    flat = flat_events(unique_events(events)).filter(
        F.col("state").isin(list(FAILURE_STATES)) & F.col("message").isNotNull()
    )
    counts = flat.groupBy("job_name", "message").agg(F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("message").asc()]
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("message"), F.lit(salt_buckets)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy("job_name", "_salt").orderBy(*order)))
    winners = local.filter(F.col("_r") <= n)
    ranked = winners.withColumn("rank", F.row_number().over(Window.partitionBy("job_name").orderBy(*order)))
    return ranked.filter(F.col("rank") <= n).select("job_name", F.col("rank").cast("int"), "message", "events")


def late_arrivals(job_events: DataFrame, metric_points: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Rows, rows later than ``late_seconds`` and the largest lateness per table and UTC day."""
    jobs = job_events.select(F.lit("job_events").alias("source_table"), F.col("time").alias("t"), "received_at")
    points = metric_points.select(F.lit("metric_points").alias("source_table"), F.col("ts").alias("t"), "received_at")
    both = jobs.unionByName(points).withColumn("_late", seconds_between("t", "received_at"))
    return both.groupBy("source_table", utc_date("t").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_late") > late_seconds).alias("late_rows"),
        F.max("_late").alias("max_late_s"),
    )
