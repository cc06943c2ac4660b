"""Conversation repair against a plain version that tries all edits of a conversation at once."""

import functools
import random
import re

import pytest
from pyspark.sql import functions as F

from segmentflow.llm import dialogue

LEGAL = re.compile(r"(s?(ua)+)?")
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def first_fault(row, earlier):
    visible = re.sub(r"[ \t-\r]", "", row[1])
    if not visible:
        return "blank"
    if row in earlier:
        return "duplicate"
    return None if visible[-1] in ".!?" else "truncated"


def cheapest(rows, faults):
    """Least ``(cost, edits, turns)`` by recursion over the rows left and the last role."""

    @functools.cache
    def best(at, last, inserts):
        options = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        steps = [("I", at, r, 2, "") for r in NEXT[last] if r != "s" and inserts]
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            steps.append(("D", at + 1, None, 3, ""))
            if fault not in ("blank", "duplicate"):
                steps += [("R", at + 1, r, 2 + (fault == "truncated"), text) for r in NEXT[last] if r != "s"]
                if role[:1] and role[:1] in NEXT[last]:
                    steps.append(("K", at + 1, role[:1], int(fault == "truncated"), text))
        for edit, to, role, price, text in steps:
            cost, edits, turns = best(to, role or last, inserts - 1 if edit == "I" else 3)
            name = rows[at][0] if edit == "K" else {"u": "user", "a": "assistant"}.get(role)
            options.append((cost + price, edit + edits, turns if edit == "D" else ((name, text), *turns)))
        return min(options, default=(10**9, "", ()))

    return best(0, "", 3)


def plain_repair(table):
    """Report and turns per conversation; ``table`` maps conv_id to ``(turn, role, text)`` rows."""
    results = {}
    for conv_id, rows in table.items():
        rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
        turns = [r[0] for r in rows if r[0] is not None]
        rows = [(" " if r[1] is None else r[1], " " if r[2] is None else r[2]) for r in rows]
        faults = [first_fault(r, rows[:n]) for n, r in enumerate(rows)]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        cost, edits, repaired = cheapest(tuple(rows), tuple(faults))
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        results[conv_id] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, edits), repaired
    return results


def made_up_conversations():
    """Invented chat turns with every kind of damage, missing values and clashing roles."""
    chosen, table = random.Random(5), {}
    for conv_id in [None, *range(60)]:
        roles = ["system", "user", "assistant", "user", "assistant", None, "", "tool", "User"]
        texts = ["Yes.", "No!", "Cut off", " \n", "", None, "Why? ", "Été.", "Long " * 500 + "."]
        table[conv_id] = [
            (chosen.choice([n, n, n, 2 * n, None]), chosen.choice(roles[: 5 if chosen.random() < 0.8 else 9]), chosen.choice(texts))
            for n in range(chosen.randint(1, 9))
        ]
    table[100] = [(7, "user", "Again.")] * 5
    return table


@pytest.mark.parametrize("block", [256, 2])
def test_repair_matches_a_plain_search(spark, block):
    table = made_up_conversations()
    rows = [(c, *row, "x", 1) for c, turns in table.items() for row in turns]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row string, block int").coalesce(1)
    report, turns = dialogue.repair_conversations(given, spark, block_rows=block)
    expected = plain_repair(table)
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == {c: e[0] for c, e in expected.items()}
    found = {}
    for r in turns.orderBy("place").collect():
        assert r["place"] == len(found.setdefault(r["conv_id"], []))
        found[r["conv_id"]].append((r["role"], r["text"]))
    assert found == {c: list(e[1]) for c, e in expected.items() if e[1]}
    assert all(LEGAL.fullmatch("".join(role[:1] for role, _ in t)) for t in found.values())


def test_one_long_conversation_is_shared_by_tasks(spark):
    rows = spark.range(20_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.expr("if(id % 2 = 0, 'user', 'assistant')").alias("role"),
        F.expr("concat('Made-up line ', if(id % 1000 = 999, 7, id), '.')").alias("text"))
    report, turns = dialogue.repair_conversations(rows, spark)
    (only,) = report.collect()
    # The twenty answers that repeat row 7 are deleted and replaced by empty ones.
    assert (only["duplicate"], only["illegal"], only["cost"]) == (20, 0, 20 * 5)
    assert only["audit"].count("DI") == 20 and turns.count() == 20_000


def test_no_conversations(spark):
    report, turns = dialogue.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), spark)
    assert report.count() == turns.count() == 0
