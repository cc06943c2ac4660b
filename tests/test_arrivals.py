"""Repeated keys in newly arrived files, found from the index of earlier runs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from segmentflow.functions.time import utc_timestamp
from segmentflow.operators import arrivals

ROWS = "source_path string, file_modified timestamp, order_id string"


@pytest.fixture
def rows():
    """Made-up rows of 12 files; files 5 to 7 share a time, and every fourth order id is missing."""
    draw = random.Random(5)
    hours = [0, 1, 2, 3, 4, 5, 5, 5, 6, 7, 8, 9]
    files = [(f"f{draw.random()}.csv", dt.datetime(2026, 3, 1, h)) for h in hours]
    return [(*file, draw.choice([None, f"o{draw.randrange(30)}", f"o{draw.randrange(30)} ", "hot"])) for file in files for _ in range(8)]


def expected(rows):
    found, before = set(), {}
    for path, modified in sorted({r[:2] for r in rows}, key=lambda f: (f[1], f[0])):
        keys = [r[2] for r in rows if r[:2] == (path, modified)]
        for key in set(keys):
            earlier, first = before.get(key, (0, path))
            if earlier + keys.count(key) > 1:
                found.add((path, modified, key, keys.count(key), earlier, first))
            before[key] = (earlier + keys.count(key), first)
    return found


@pytest.mark.parametrize("ends", [[None], [2, 5, 6, 6, None]], ids=["one run", "five runs"])
def test_repeats_equal_a_plain_count(spark, tmp_path, rows, ends):
    records = spark.createDataFrame(rows, ROWS)
    for end in ends:
        until = None if end is None else utc_timestamp(f"2026-03-01T{end:02}:00:00")
        arrivals.check_new_files(records, "order_id", str(tmp_path), until)
    found = arrivals.repeats_found(spark, str(tmp_path), "order_id").collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows)


def test_a_failed_run_is_made_up_for(spark, tmp_path, rows, monkeypatch):
    records = spark.createDataFrame(rows, ROWS)
    arrivals.check_new_files(records, "order_id", str(tmp_path), utc_timestamp("2026-03-01T05:00:00"))
    with monkeypatch.context() as broken:
        broken.setattr(arrivals, "repeated_keys", lambda fresh, seen: fresh.select(F.raise_error(F.lit("stopped for the test")).alias("x")))
        with pytest.raises(Exception, match="stopped for the test"):
            arrivals.check_new_files(records, "order_id", str(tmp_path))
    arrivals.check_new_files(records, "order_id", str(tmp_path))
    found = arrivals.repeats_found(spark, str(tmp_path), "order_id").collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows)
