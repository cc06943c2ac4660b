"""The account change feed applied as a stream.

A streaming aggregate keeps, per key, the change with the highest ``seq`` in the
state store, so delete markers and last sequence numbers survive between batches and a
late, lower ``seq`` can never revive or override a row.  Each batch writes the keys it
changed to its own folder (replays overwrite); the current table is the newest change
per key over those folders, deletes removed.  After the first batch and every
``compact_every`` batches the change sets so far are merged into a snapshot, so a reader
merges the newest snapshot with the few change sets written after it instead of the whole
history.  Older snapshots stay readable: ``replica_at`` reads the table as it stood after
any batch from any snapshot before it, and ``check_snapshots`` compares all these readings
with the feed itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmentflow.operators.replica import DELETE, KEY, VALUE_COLUMNS, latest_changes
from segmentflow.streaming.common import read_batches, write_batch

CHANGE_SCHEMA = "account_id bigint, account_name string, email string, balance decimal(12,2), tier string, op string, seq bigint"
CHANGE_SCHEMA_COLUMNS = [f.split(" ")[0] for f in CHANGE_SCHEMA.split(", ")]


def start_apply_changes_stream(
    changes: DataFrame,
    updates_root: str,
    checkpoint: str,
    key: str = KEY,
    columns: Sequence[str] = VALUE_COLUMNS,
    available_now: bool = True,
    snapshots_root: str | None = None,
    compact_every: int = 10,
) -> StreamingQuery:
    latest = latest_changes(changes, key, columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates_root, batch_id)
        if snapshots_root and (batch_id == 0 or (batch_id + 1) % compact_every == 0):
            compact(batch.sparkSession, updates_root, snapshots_root, batch_id, key, columns)

    writer = latest.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_updates(spark: SparkSession, updates_root: str) -> DataFrame:
    """All change sets or snapshots under a folder, with the ``batch_id`` that wrote them."""
    return read_batches(spark, updates_root, CHANGE_SCHEMA + ", batch_id bigint")


def _changes_since_snapshot(
    spark: SparkSession, updates_root: str, snapshots_root: str | None, upto: int | None = None, snapshot: int | None = None
) -> DataFrame:
    """A snapshot (the newest one, if none is named) with the change sets after it, up to batch ``upto``."""
    updates = read_updates(spark, updates_root)
    if upto is not None:
        updates = updates.filter(F.col("batch_id") <= upto)
    if not snapshots_root:
        return updates.drop("batch_id")
    snapshots = read_updates(spark, snapshots_root)
    if snapshot is None:
        snapshot = snapshots.agg(F.max("batch_id")).first()[0]
    if snapshot is None:
        return updates.drop("batch_id")
    base = snapshots.filter(F.col("batch_id") == snapshot)
    return base.unionByName(updates.filter(F.col("batch_id") > snapshot)).drop("batch_id")


def compact(
    spark: SparkSession,
    updates_root: str,
    snapshots_root: str,
    batch_id: int,
    key: str = KEY,
    columns: Sequence[str] = VALUE_COLUMNS,
) -> None:
    """Merge everything up to ``batch_id`` into one snapshot (delete markers kept).

    It starts from the newest earlier snapshot, never from one that an interrupted attempt at
    the same batch left behind, because that one is being replaced."""
    earlier = read_updates(spark, snapshots_root).filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    since = _changes_since_snapshot(spark, updates_root, snapshots_root if earlier is not None else None, batch_id, earlier)
    write_batch(latest_changes(since, key, columns).select(*CHANGE_SCHEMA_COLUMNS), snapshots_root, batch_id)


def current_replica(
    spark: SparkSession, updates_root: str, snapshots_root: str | None = None, key: str = KEY, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """The replica from the newest snapshot and the change sets written after it."""
    return current_table(_changes_since_snapshot(spark, updates_root, snapshots_root), key, columns)


def replica_at(
    spark: SparkSession,
    updates_root: str,
    snapshots_root: str,
    batch_id: int,
    snapshot: int,
    key: str = KEY,
    columns: Sequence[str] = VALUE_COLUMNS,
) -> DataFrame:
    """The replica as it stood after ``batch_id``, read from the snapshot of batch ``snapshot``."""
    if snapshot > batch_id:
        raise ValueError(f"the snapshot of batch {snapshot} is newer than batch {batch_id}")
    return current_table(_changes_since_snapshot(spark, updates_root, snapshots_root, batch_id, snapshot), key, columns)


def check_snapshots(
    changes: DataFrame,
    updates: DataFrame,
    snapshots: DataFrame,
    key: str = KEY,
    columns: Sequence[str] = VALUE_COLUMNS,
    amount: str = "balance",
) -> DataFrame:
    """Whether every snapshot, with the change sets after it, gives the table that the feed gives.

    ``changes`` is the feed with the ``batch_id`` that delivered each row; ``updates`` and
    ``snapshots`` come from :func:`read_updates`.  Per batch: ``accounts`` present after it, their
    total ``amount`` (null if all are null), and ``mismatches``: keys, summed over all snapshots so
    far, whose row read from that snapshot differs from the feed's (null equals null).

    No state is built per batch.  A key's row changes only in batches that mention it, so each key
    gives its changes in count, amount and mismatch there, and running totals over the batches
    give the rest.  A key has one row per batch at most before its history is put in order.
    """
    state = F.struct("seq", "op", *columns)
    ids = [r["batch_id"] for r in snapshots.select("batch_id").distinct().collect()]  # one per snapshot folder
    all_ids = F.array(*map(F.lit, ids)).cast("array<bigint>")

    def visible(s: Column) -> Column:
        return F.when(s.isNotNull() & ~s["op"].eqNullSafe(F.lit(DELETE)), F.struct(s["seq"], *[s[c] for c in columns]))

    def change(value: Column, history) -> Column:
        return value - F.coalesce(F.lag(value).over(history), F.lit(0))

    fed = changes.groupBy(key, "batch_id").agg(F.max(state).alias("fed"))
    order = Window.partitionBy(key).orderBy("batch_id")
    row = visible(F.max("fed").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sizes = fed.select(key, "batch_id", row.alias("row")).select(
        "batch_id",
        change(F.col("row").isNotNull().cast("bigint"), order).alias("accounts"),
        change(F.col(f"row.{amount}").isNotNull().cast("bigint"), order).alias("known"),
        change(F.coalesce(f"row.{amount}", F.lit(0)), order).alias("amount"),
        F.lit(0).cast("bigint").alias("mismatches"),
    )

    # What the feed says before a snapshot counts from that snapshot on.
    expected = fed.select(key, F.explode(all_ids).alias("snapshot"), "batch_id", "fed").withColumn(
        "batch_id", F.greatest("batch_id", "snapshot")
    )
    later = updates.select(key, F.explode(F.filter(all_ids, lambda s: s < F.col("batch_id"))).alias("snapshot"), "batch_id", state.alias("read"))
    read = later.unionByName(snapshots.select(key, F.col("batch_id").alias("snapshot"), "batch_id", state.alias("read")))
    both = expected.unionByName(read, allowMissingColumns=True).groupBy("snapshot", key, "batch_id").agg(
        F.max("fed").alias("fed"), F.max("read").alias("read")
    )
    order = Window.partitionBy("snapshot", key).orderBy("batch_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    differs = ~visible(F.max("fed").over(so_far)).eqNullSafe(visible(F.max("read").over(so_far)))
    faults = both.select("snapshot", key, "batch_id", differs.cast("bigint").alias("differs")).select(
        "batch_id", change(F.col("differs"), order).alias("mismatches")
    )

    names = ("accounts", "known", "amount", "mismatches")
    per_batch = sizes.unionByName(faults, allowMissingColumns=True).groupBy("batch_id").agg(*[F.sum(c).alias(c) for c in names])
    total = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)  # a row per batch
    totals = per_batch.select("batch_id", *[F.sum(c).over(total).alias(c) for c in names])
    return totals.select(
        "batch_id", "accounts", F.when(F.col("known") > 0, F.col("amount")).cast("decimal(22,2)").alias(amount), "mismatches"
    )


def current_table(updates: DataFrame, key: str = KEY, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """The replica from the written per-batch updates: highest ``seq`` per key, no deletes."""
    last = latest_changes(updates, key, columns)
    return last.filter(~F.col("op").eqNullSafe(F.lit(DELETE))).select(key, *columns, "seq")
