"""Properties over generated inputs, checked against plain-Python versions."""

from hypothesis import given, settings
from hypothesis import strategies as st

from segmentflow.operators import load as ld
from segmentflow.operators import replica as rp

FEED_SCHEMA = (
    "seq bigint, op string, commit_ts timestamp, account_id bigint, account_name string, "
    "email string, balance decimal(12,2), tier string"
)

changes = st.lists(
    st.tuples(st.sampled_from([None, "I", "U", "D"]), st.integers(0, 4), st.text("abc", max_size=2)),
    max_size=15,
)


@settings(max_examples=10, deadline=None)
@given(changes, st.randoms())
def test_change_feed_equals_latest_seq_per_key(spark, feed, rnd):
    rows = [(seq, op, None, key, name, None, None, None) for seq, (op, key, name) in enumerate(feed, start=1)]
    rnd.shuffle(rows)
    rows += rows[: len(rows) // 3]  # redeliveries
    want = {}
    for seq, op, _, key, name, *_ in rows:
        if key not in want or seq > want[key][0]:
            want[key] = (seq, op, name)
    expected = sorted((k, name, seq) for k, (seq, op, name) in want.items() if op != "D")
    got = sorted(
        (r["account_id"], r["account_name"], r["seq"])
        for r in rp.apply_changes(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
    )
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 9)), max_size=12),
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 9)), max_size=8),
)
def test_upsert_equals_delete_then_insert(spark, target_rows, batch_rows):
    keys = {k for k, _ in batch_rows if k is not None}
    want = sorted([r for r in target_rows if r[0] is None or r[0] not in keys] + batch_rows, key=str)
    target = spark.createDataFrame(target_rows, "k int, v int")
    batch = spark.createDataFrame(batch_rows, "k int, v int")
    assert sorted(map(tuple, ld.upsert(target, batch, "k").collect()), key=str) == want
