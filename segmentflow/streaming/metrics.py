"""Metric streams: five-minute rollups and continuous alarm evaluation with transitions.

Points may arrive up to ``lateness`` behind the newest point; identical points are
dropped with state bounded by the same watermark.  Windows are emitted once, when the
watermark closes them, to exactly-once file sinks.  Alarm transitions come from the same
query that evaluates the windows: each batch's closed windows are compared, in time order,
with the last state of every alarm.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmentflow.operators.monitoring import SERIES, alarm_state, alarm_transitions, statistic_value
from segmentflow.streaming.common import batch_folder, read_batches, write_batch

DEFAULT_LATENESS = "6 hours"
ROLLUP_SCHEMA = (
    "namespace string, metric string, dimension_name string, dimension_value string, window_start timestamp, "
    "sum double, avg double, max double, min double, samples bigint"
)
EVALUATION_SCHEMA = "alarm_name string, window_start timestamp, value double, state string"
TRANSITION_SCHEMA = "alarm_name string, window_start timestamp, from_state string, to_state string, value double"


def usable_point_stream(points: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Points behind a watermark on ``ts``, identical rows once, null and NaN dropped."""
    watermarked = points.withWatermark("ts", lateness)
    return watermarked.dropDuplicates(points.columns).filter(F.col("value").isNotNull() & ~F.isnan("value"))


def start_rollup_stream(
    points: DataFrame, sink: str, checkpoint: str, period_seconds: int = 300, lateness: str = DEFAULT_LATENESS, available_now: bool = True
) -> StreamingQuery:
    rollup = (
        usable_point_stream(points, lateness)
        .groupBy(*SERIES, F.window("ts", f"{period_seconds} seconds").alias("w"))
        .agg(
            F.sum("value").alias("sum"),
            F.avg("value").alias("avg"),
            F.max("value").alias("max"),
            F.min("value").alias("min"),
            F.count("value").alias("samples"),
        )
        .select(*SERIES, F.col("w.start").alias("window_start"), "sum", "avg", "max", "min", "samples")
    )
    writer = (
        rollup.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def closed_evaluations(points: DataFrame, specs: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Value and state of each alarm's period, emitted once, when no accepted point can fall into it any more.

    A stream's windows have a constant length, so each distinct period is aggregated on its own,
    and behind its own watermark: one that several aggregates share closes the windows of only one.
    """
    periods = sorted(r["period_seconds"] for r in specs.select("period_seconds").distinct().collect())
    if not periods:
        raise ValueError("no alarms are defined")

    def evaluated(period: int) -> DataFrame:
        alarms = specs.where(F.col("period_seconds") == period)
        joined = usable_point_stream(points, lateness).join(alarms, list(SERIES))
        windows = joined.groupBy("alarm_name", "statistic", "comparison", "threshold", F.window("ts", f"{period} seconds").alias("w"))
        state = alarm_state(F.col("value"), F.col("comparison"), F.col("threshold"))
        return windows.agg(statistic_value().alias("value")).select("alarm_name", F.col("w.start").alias("window_start"), "value", state.alias("state"))

    return reduce(DataFrame.unionByName, map(evaluated, periods))


def start_alarm_stream(
    points: DataFrame, specs: DataFrame, sink: str, checkpoint: str, lateness: str = DEFAULT_LATENESS, available_now: bool = True
) -> StreamingQuery:
    """Evaluate the alarms over arriving points and emit each change of an alarm's state exactly once.

    Each micro-batch writes its newly closed periods under ``sink/closed``, compares them with the
    last one of every alarm, which the batch before has kept under ``sink/last``, and writes the
    changes under ``sink/changes``.  All go to folders of the batch, so a batch that runs again
    after a failure replaces them.  An alarm's periods close in time order, so no later batch
    holds an earlier period.

    Only the first write computes the windows, because computing them also saves their state: two
    executors that did so at once, even for a cached batch, would overwrite each other's state files.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        read = batch.sparkSession.read.schema(EVALUATION_SCHEMA)
        write_batch(batch, f"{sink}/closed", batch_id)
        closed = periods = read.parquet(batch_folder(f"{sink}/closed", batch_id))
        if batch_id:
            periods = closed.unionByName(read.parquet(batch_folder(f"{sink}/last", batch_id - 1)))
        new = closed.select("alarm_name", "window_start")
        write_batch(alarm_transitions(periods).join(new, ["alarm_name", "window_start"], "left_semi"), f"{sink}/changes", batch_id)
        latest = periods.groupBy("alarm_name").agg(F.max(F.struct("window_start", "value", "state")).alias("p"))
        write_batch(latest.select("alarm_name", "p.*"), f"{sink}/last", batch_id)

    writer = closed_evaluations(points, specs, lateness).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def emitted_transitions(spark: SparkSession, sink: str) -> DataFrame:
    """All state changes that :func:`start_alarm_stream` has written under ``sink``."""
    return read_batches(spark, f"{sink}/changes", TRANSITION_SCHEMA + ", batch_id bigint").drop("batch_id")
