"""Job event streams: alert routing with exactly-once alerts, and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmentflow.operators.monitoring import failure_alerts, flat_events, match_events
from segmentflow.streaming.common import write_batch


def start_alert_stream(
    events: DataFrame, alerts_root: str, quality_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Route job events as they arrive: failures become alert messages, successes are
    handed to the quality check.  Each micro-batch writes its own folders, so a replayed
    batch rewrites rather than repeats.  However late an event or its redelivery arrives, it
    counts once: the checkpoint holds the offsets and the ids of all routed events seen."""
    routed = match_events(events).dropDuplicates(["event_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(failure_alerts(batch), alerts_root, batch_id)
            write_batch(
                batch.filter(F.col("route") == "quality_check").select("event_id", "time", "job_name", "state"),
                quality_root,
                batch_id,
            )
        finally:
            batch.unpersist()

    writer = routed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_event_count_stream(
    events: DataFrame, counts_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running counts of distinct events per (job_name, state), all sources.  However late
    an event arrives, it counts once: all event ids seen stay in the state.  Every batch
    writes the complete, small count table to its own folder; the newest one is current."""
    counts = (
        flat_events(events.dropDuplicates(["event_id"]))
        .groupBy("job_name", "state")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, counts_root, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(all_batches: DataFrame) -> DataFrame:
    """The newest complete count table among the written batches."""
    newest = all_batches.agg(F.max("batch_id")).scalar()
    return all_batches.filter(F.col("batch_id") == newest).select("job_name", "state", "events")
