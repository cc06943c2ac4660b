"""Sending segment updates to a CRM through a writer that the caller supplies."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentflow.sources.files import write_parquet

# Takes the new segment of each of some contacts, and raises an error unless the CRM has taken all.
ContactWriter = Callable[[dict[str, int]], None]

UNSURE_SCHEMA = "contact_id string, new_segment int, reason string"


def send_updates(
    updates: DataFrame, read_contacts: Callable[[], DataFrame], write: ContactWriter, out: str, batch_size: int = 200, tries: int = 4
) -> None:
    """Send ``contact_id`` and ``new_segment`` of ``updates``, each exactly once, in batches from many tasks.

    Nobody knows how much of a failed batch the CRM has taken, nor what a task sent before its
    executor was lost.  Such rows are not sent again at once but kept under ``out`` with the
    reason.  When all tasks have ended, the contacts as the CRM now holds them
    (``read_contacts``) tell which updates are still due.  ``updates`` has to be a stored table:
    tasks that read a shuffle could run again without being told so.
    """

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_attempt = TaskContext.get().attemptNumber() == 0
        for frame in frames:
            for start in range(0, len(frame), batch_size):
                batch = frame.iloc[start : start + batch_size]
                if not first_attempt:
                    yield batch.assign(reason="an earlier attempt of the task was lost")
                    continue
                try:
                    write(dict(zip(batch["contact_id"], batch["new_segment"].tolist())))
                except Exception as err:
                    yield batch.assign(reason=repr(err))

    spark = updates.sparkSession
    due = updates.select("contact_id", "new_segment")
    for number in range(tries):
        folder = f"{out}/try={number}"
        write_parquet(due.mapInPandas(send, UNSURE_SCHEMA), f"{folder}/unsure")
        unsure = spark.read.schema(UNSURE_SCHEMA).parquet(f"{folder}/unsure")
        if unsure.isEmpty():
            return
        held = read_contacts().select("contact_id", "segment")
        missing = unsure.join(held, "contact_id").where(~F.col("segment").eqNullSafe(F.col("new_segment")))
        write_parquet(missing.select("contact_id", "new_segment", "reason"), f"{folder}/due")
        due = spark.read.schema(UNSURE_SCHEMA).parquet(f"{folder}/due")
        first = due.first()
        if first is None:
            return
        due = due.drop("reason")
    raise RuntimeError(f"the CRM has not taken all updates after {tries} tries; those left are in {folder}/due: {first['reason']}")
