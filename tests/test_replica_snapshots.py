"""The streamed replica read from each of its snapshots, against the feed replayed in plain Python."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from segmentflow.streaming import replica
from segmentflow.streaming.common import batch_folder, stream_parquet

SCHEMA = "seq bigint, op string, commit_ts timestamp, account_id bigint, account_name string, email string, balance decimal(12,2), tier string"
BATCHES = 7


def made_up_feed():
    """Made-up changes of few accounts: deletes, revivals, late lower seqs, nulls and redelivered rows."""
    rng = random.Random(5)
    seqs = list(range(1, 121))
    batches = [[] for _ in range(BATCHES)]
    for seq in seqs:
        number = min(BATCHES - 1, max(0, seq * BATCHES // 121 + rng.choice([0, 0, 0, 1, -1])))
        op = None if seq < 10 else rng.choice("IUUUDD")
        balance = None if rng.random() < 0.3 else Decimal(rng.randrange(-999, 99999)) / 100
        row = (seq, op, dt.datetime(2026, 3, 1), rng.randrange(1, 16), rng.choice(["a", "b", None]), None, balance, rng.choice(["x", None]))
        batches[number] += [row] * rng.choice([1, 1, 2])
    return batches


def plain_state(rows):
    newest = {}
    for row in rows:
        if row[3] not in newest or row[0] > newest[row[3]][0]:
            newest[row[3]] = row
    return {key: (*row[3:], row[0]) for key, row in newest.items() if row[1] != "D"}


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    """The feed delivered batch by batch; the stream restarts from its checkpoint for each."""
    root = str(tmp_path_factory.mktemp("replica"))
    batches = made_up_feed()
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(f"{root}/feed")
        replica.start_apply_changes_stream(
            stream_parquet(spark, f"{root}/feed", SCHEMA), f"{root}/updates", f"{root}/checkpoint", snapshots_root=f"{root}/snapshots", compact_every=3
        ).awaitTermination()
    feed = spark.createDataFrame([(*row, n) for n, rows in enumerate(batches) for row in rows], SCHEMA + ", batch_id bigint")
    return root, batches, feed


def check(spark, root, feed, updates=None, snapshots=None):
    updates = replica.read_updates(spark, f"{root}/updates") if updates is None else updates
    snapshots = replica.read_updates(spark, f"{root}/snapshots") if snapshots is None else snapshots
    return [tuple(r) for r in replica.check_snapshots(feed, updates, snapshots).orderBy("batch_id").collect()]


def expected(batches, mismatches):
    for n in range(BATCHES):
        state = plain_state([row for rows in batches[: n + 1] for row in rows])
        known = [row[3] for row in state.values() if row[3] is not None]
        yield n, len(state), sum(known) if known else None, mismatches[n]


def test_every_snapshot_leads_to_the_feeds_state(spark, streamed):
    root, batches, feed = streamed
    assert check(spark, root, feed) == list(expected(batches, [0] * BATCHES))
    for snapshot, batch in ((0, 0), (0, 6), (2, 4), (5, 6)):
        got = replica.replica_at(spark, f"{root}/updates", f"{root}/snapshots", batch, snapshot)
        assert {r["account_id"]: tuple(r) for r in got.collect()} == plain_state([r for rows in batches[: batch + 1] for r in rows])
    with pytest.raises(ValueError):
        replica.replica_at(spark, f"{root}/updates", f"{root}/snapshots", 1, 2)


@pytest.mark.parametrize("fault", ["lost row", "changed row", "lost change set"])
def test_planted_faults_are_counted_until_a_later_change_hides_them(spark, streamed, fault):
    root, batches, feed = streamed
    updates = replica.read_updates(spark, f"{root}/updates")
    snapshots = replica.read_updates(spark, f"{root}/snapshots")
    ours = (F.col("batch_id") == 2) & (F.col("account_id") <= 8)
    if fault == "lost row":
        snapshots = snapshots.filter(~ours)
    elif fault == "changed row":
        snapshots = snapshots.withColumn("tier", F.when(ours, "wrong").otherwise(F.col("tier")))
    else:
        updates = updates.filter(F.col("batch_id") != 4)

    saved = {"u": [tuple(r) for r in updates.collect()], "s": [tuple(r) for r in snapshots.collect()]}
    mismatches = []
    for n in range(BATCHES):
        want, count = plain_state([row for rows in batches[: n + 1] for row in rows]), 0
        for s in {row[-1] for row in saved["s"] if row[-1] <= n}:
            rows = [r for r in saved["s"] if r[-1] == s] + [r for r in saved["u"] if s < r[-1] <= n]
            got = plain_state([(r[6], r[5], None, *r[:5]) for r in rows])
            count += sum(want.get(key) != got.get(key) for key in want.keys() | got.keys())
        mismatches.append(count)
    assert any(mismatches)
    assert check(spark, root, feed, updates, snapshots) == list(expected(batches, mismatches))


def test_a_repeated_batch_replaces_its_own_snapshot(spark, streamed):
    root, batches, feed = streamed
    for batch in (5, 0):
        spark.createDataFrame([], replica.CHANGE_SCHEMA).write.mode("overwrite").parquet(batch_folder(f"{root}/snapshots", batch))
        replica.compact(spark, f"{root}/updates", f"{root}/snapshots", batch)
        replica.compact(spark, f"{root}/updates", f"{root}/snapshots", batch)
    assert check(spark, root, feed) == list(expected(batches, [0] * BATCHES))
