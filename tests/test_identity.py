"""Users and contacts joined into customers, against a plain union of sets."""

import os
import random
import re

import duckdb
import pytest

from segmentflow.operators.identity import smallest_reachable


def united(pairs):
    """The smallest name that each name is connected with."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in list(parent)}


def test_long_chains_stars_and_rings(spark, tmp_path):
    names = [f"m{n:04}" for n in range(900)]
    random.Random(3).shuffle(names)
    chain, star, ring = names[:300], names[300:600], names[600:]
    pairs = [*zip(chain, chain[1:]), *((star[0], s) for s in star), *zip(ring, ring[1:] + ring[:1])]
    got = smallest_reachable(spark.createDataFrame(pairs, "member string, root string"), str(tmp_path)).collect()
    assert {r["member"]: r["root"] for r in got} == {m: low for m, low in united(pairs).items() if m != low}


def test_no_links(spark, tmp_path):
    assert smallest_reachable(spark.createDataFrame([], "member string, root string"), str(tmp_path)).count() == 0
