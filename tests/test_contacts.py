"""Contact updates sent to a CRM that fails in the middle."""

import json
import uuid
from functools import partial

import pytest

from segmentflow.sources.contacts import send_updates


def keep_updates(folder, failures, segments):
    """A made-up CRM: it keeps each call as a file, and its first calls fail halfway."""
    fails = len(list(folder.glob("*.json"))) < failures
    taken = list(segments.items())[: len(segments) // 2 if fails else None]
    (folder / f"{uuid.uuid4().hex}.json").write_text("\n".join(json.dumps({"contact_id": c, "segment": s}) for c, s in taken))
    if fails:
        raise ConnectionError("broken off for the test")


@pytest.fixture
def crm(spark, tmp_path):
    contacts = spark.createDataFrame([(f"c{n}", None if n % 3 else 4) for n in range(500)], "contact_id string, segment int")
    updates = f"{tmp_path}/updates"
    contacts.selectExpr("contact_id", "CAST(substr(contact_id, 2) AS INT) % 4 AS new_segment", "'x' AS note").repartition(5).write.parquet(updates)
    taken = tmp_path / "crm"
    taken.mkdir()

    def now():
        sent = spark.read.schema("contact_id string, segment int").json(str(taken)).withColumnRenamed("segment", "sent")
        return contacts.join(sent, "contact_id", "left").selectExpr("contact_id", "coalesce(sent, segment) AS segment")

    return spark.read.parquet(updates), now, taken


def test_every_update_is_taken_once(spark, tmp_path, crm):
    updates, now, taken = crm
    send_updates(updates, now, partial(keep_updates, taken, 2), f"{tmp_path}/sending", batch_size=30)
    sent = [json.loads(line) for file in taken.glob("*.json") for line in file.read_text().splitlines()]
    assert sorted((s["contact_id"], s["segment"]) for s in sent) == sorted((f"c{n}", n % 4) for n in range(500))


def test_a_crm_that_keeps_failing_raises(spark, tmp_path, crm):
    updates, now, taken = crm
    with pytest.raises(RuntimeError, match="not taken all updates after 2 tries"):
        send_updates(updates, now, partial(keep_updates, taken, 10_000), f"{tmp_path}/sending", tries=2)


def test_nothing_to_send(spark, tmp_path, crm):
    updates, now, taken = crm
    send_updates(updates.limit(0), now, partial(keep_updates, taken, 0), f"{tmp_path}/sending")
    assert not list(taken.iterdir())
