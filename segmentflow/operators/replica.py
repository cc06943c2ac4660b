"""Replication of a database table from its change feed: full load, applying changes,
point-in-time views and feed statistics.

A feed row is a full row image with ``seq`` (higher is later), ``op`` ('I', 'U', 'D',
or null for full-load rows) and ``commit_ts``.  Per key the highest ``seq`` wins: a 'D'
removes the row, anything else sets it.  That is a grouped ``max`` of a struct led by
``seq`` -- a partial aggregate, so a hot key is combined before the shuffle, and the
result does not depend on the order of the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentflow.functions.time import utc_date

KEY = "account_id"
VALUE_COLUMNS = ("account_name", "email", "balance", "tier")
DELETE = "D"
# Changes of one key are ordered in ranges of this many sequence numbers.
ORDERED_RANGE = 65_536


def unique_changes(changes: DataFrame, seq: str = "seq") -> DataFrame:
    """Drop redelivered changes: rows with equal ``seq`` are copies of one change."""
    return changes.dropDuplicates([seq])


def full_load(changes: DataFrame, key: str = KEY, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Distinct full-load rows (null ``op``), values unchanged."""
    return changes.filter(F.col("op").isNull()).select(key, *columns).distinct()


def latest_changes(changes: DataFrame, key: str = KEY, columns: Sequence[str] = VALUE_COLUMNS, seq: str = "seq") -> DataFrame:
    """Per key, the change with the highest ``seq`` (its op kept), delete markers included."""
    last = F.max(F.struct(F.col(seq).alias("seq"), F.col("op").alias("op"), *[F.col(c) for c in columns]))
    return changes.groupBy(key).agg(last.alias("_last")).select(
        key, *[F.col(f"_last.{c}").alias(c) for c in columns], F.col("_last.op").alias("op"), F.col("_last.seq").alias(seq)
    )


def apply_changes(changes: DataFrame, key: str = KEY, columns: Sequence[str] = VALUE_COLUMNS, seq: str = "seq") -> DataFrame:
    """The current table: per key the highest-``seq`` change, unless it is a delete.

    Full-load rows act as inserts; an update of an unknown key inserts it and a delete of
    an unknown key does nothing.  Shuffling the feed gives the same result.
    """
    latest = latest_changes(changes, key, columns, seq)
    return latest.filter(~F.col("op").eqNullSafe(F.lit(DELETE))).select(key, *columns, seq)


def point_in_time(changes: DataFrame, as_of, key: str = KEY, columns: Sequence[str] = VALUE_COLUMNS, seq: str = "seq") -> DataFrame:
    """The table as it stood at ``as_of`` (a timestamp Column): changes committed by then."""
    return apply_changes(changes.filter(F.col("commit_ts") <= as_of), key, columns, seq)


def change_stats(changes: DataFrame, key: str = KEY) -> DataFrame:
    """Changes and distinct keys per UTC commit day and operation ('FULL' for full load)."""
    return (
        unique_changes(changes)
        .groupBy(utc_date("commit_ts").alias("day"), F.coalesce(F.col("op"), F.lit("FULL")).alias("op"))
        .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct(key).alias("accounts"))
    )


def apply_summary(snapshot: DataFrame, current: DataFrame, key: str = KEY, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """How the current table differs from the snapshot: deleted, added, changed and
    unchanged keys (null equals null), in one full outer join and one aggregate."""
    s = snapshot.select(key, F.struct(*columns).alias("_s"))
    c = current.select(key, F.struct(*columns).alias("_c"))
    joined = s.join(c, key, "full_outer")
    in_s, in_c = F.col("_s").isNotNull(), F.col("_c").isNotNull()
    same = F.lit(True)
    for col in columns:
        same = same & F.col(f"_s.{col}").eqNullSafe(F.col(f"_c.{col}"))
    return joined.agg(
        F.count_if(in_s).alias("snapshot_accounts"),
        F.count_if(in_c).alias("current_accounts"),
        F.count_if(in_s & ~in_c).alias("deleted"),
        F.count_if(in_c & ~in_s).alias("added"),
        F.count_if(in_s & in_c & ~same).alias("changed"),
        F.count_if(in_s & in_c & same).alias("unchanged"),
    )


def snapshot_per_key(changes: DataFrame, key: str = KEY, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """The full-load image of each key (its highest-``seq`` full-load row)."""
    return apply_changes(changes.filter(F.col("op").isNull()), key, columns).drop("seq")


def content_digest(table: DataFrame) -> tuple:
    """Column names, row count and sums of two row hashes: equal for tables that hold the same
    rows equally often, in any order."""
    nulls = F.concat(*[F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in table.columns])
    cells = [F.col(f"`{c}`") for c in table.columns]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), nulls, *cells).cast("decimal(20,0)"))
    return tuple(table.columns), *table.agg(F.count(F.lit(1)), total(1), total(2)).first()


def column_nulls(table: DataFrame) -> DataFrame:
    """``column_name``, ``position`` (from 1), ``rows`` of the table and ``nulls`` of each column."""
    counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(table.columns)])
    columns = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col("rows"), F.col(f"n{i}").alias("nulls"))
        for i, c in enumerate(table.columns)
    ]
    return counts.select(F.inline(F.array(*columns)))


def with_neighbour(rows: DataFrame, key: str, seq: str, value: str, name: str, following: bool = False) -> DataFrame:
    """Add as ``name`` the non-null column ``value`` of the key's previous row in order of the
    distinct numbers ``seq``, or of its next row; null where there is none.

    Rows are ordered within ranges of ``seq``, and over a whole key only one row of each range,
    so a key that holds a large part of all rows is spread over many tasks.
    """
    order = (lambda c: F.col(c).desc()) if following else F.col
    nearest = F.min if following else F.max
    ranged = rows.withColumn("_range", F.floor(F.col(seq) / ORDERED_RANGE))
    inside = F.lag(value).over(Window.partitionBy(key, "_range").orderBy(order(seq)))
    edges = ranged.groupBy(key, "_range").agg(nearest(F.struct(F.col(seq), F.col(value).alias("_edge"))).alias("_e"))
    beyond = F.lag("_e._edge").over(Window.partitionBy(key).orderBy(order("_range")))
    joined = ranged.withColumn("_inside", inside).join(edges.select(key, "_range", beyond.alias("_beyond")), [key, "_range"])
    return joined.withColumn(name, F.coalesce("_inside", "_beyond")).drop("_range", "_inside", "_beyond")


def version_history(changes: DataFrame, key: str = KEY, columns: Sequence[str] = VALUE_COLUMNS, seq: str = "seq") -> DataFrame:
    """Every version of every row: its values, the change that brought them and the change that ended them.

    A version lasts while consecutive changes leave the row present with the same values (null
    equals null).  An update that changes nothing starts no version; a row that returns after
    a delete starts a new one.  The current versions are the rows of :func:`apply_changes`.
    """
    present = ~F.col("op").eqNullSafe(F.lit(DELETE))
    state = F.struct(present.alias("present"), *[F.when(present, F.col(c)).alias(c) for c in columns])
    states = unique_changes(changes, seq).select(key, seq, F.struct(seq, "commit_ts").alias("_at"), state.alias("_state"))
    turns = with_neighbour(states, key, seq, "_state", "_before").where(~F.col("_state").eqNullSafe(F.col("_before")))
    ended = with_neighbour(turns.drop("_before"), key, seq, "_at", "_end", following=True)
    return ended.where("_state.present").select(
        key,
        F.col(seq).alias("from_seq"),
        F.col(f"_end.{seq}").alias("to_seq"),
        F.col("_at.commit_ts").alias("valid_from"),
        F.col("_end.commit_ts").alias("valid_to"),
        *[F.col(f"_state.{c}").alias(c) for c in columns],
        F.col("_end").isNull().alias("is_current"),
    )
