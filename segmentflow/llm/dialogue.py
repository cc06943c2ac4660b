"""Repair of conversations whose turns are blank, repeated, cut short, lost or given to the wrong role.

A conversation should be an optional system turn, then pairs of a user and an assistant turn.
Edits bring it there: K keeps a row, R gives it the other role (cost 2), D deletes it (3) and
I inserts an empty turn (2).  Blank and repeated rows must go; a row cut short costs 1 more if
it stays.  Rows and what may follow the last turn kept span a lattice, and the cheapest edits
are a shortest path in it, found by a search from both ends.

Rows are cut into blocks that are searched apart, once for each state that a block may start
and end in.  Folding these few paths joins the blocks, so a conversation of any length is
shared by many tasks and only its edits meet in one.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.llm.common import look_up, stored

BLOCK = 256
BLANKS = " \t\n\x0b\x0c\r"
LEGAL = {"su", "ua", "au"}
START, SYSTEM, USER, ASSISTANT = range(4)

#: State after a row of a role (by its initial) in each state; what is missing is not allowed.
STEPS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: Turns missing at the end of a conversation that stops in a state.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
ROLES = {USER: "user", ASSISTANT: "assistant"}


def turn_due(state: int) -> int:
    """The state after the user or assistant turn that may come next."""
    return ASSISTANT if state == USER else USER


def edits(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """``(edit, state after it, cost)`` for a row; ``code`` is its role's initial, upper case if cut short, x if it must go."""
    yield "D", state, 3
    if code != "x":
        short = code.isupper()
        if code.lower() in STEPS[state]:
            yield "K", STEPS[state][code.lower()], short
        yield "R", turn_due(state), 2 + short


class Search:
    """One side of the search: cheapest costs, each with the least edits in ASCII order.

    Nodes are ``(row, state)``.  Of nodes that cost the same, those nearer to the side's start
    go first, since only edits that pass on to another row can be free.
    """

    def __init__(self, start: tuple[int, int], direction: int):
        self.direction, self.labels, self.done = direction, {start: (0, "")}, {}
        self.heap = [(0, direction * start[0], start)]

    def next_cost(self) -> float:
        while self.heap and self.heap[0][2] in self.done:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self, edges) -> tuple[int, int]:
        _, _, node = heapq.heappop(self.heap)
        cost, path = self.done[node] = self.labels[node]
        for edit, other, price in edges(*node):
            label = (cost + price, path + edit if self.direction > 0 else edit + path)
            if other not in self.done and (other not in self.labels or label < self.labels[other]):
                self.labels[other] = label
                heapq.heappush(self.heap, (label[0], self.direction * other[0], other))
        return node


@functools.lru_cache(maxsize=200_000)
def cheapest_edits(codes: str, first: int, last: int) -> tuple[int, str] | None:
    """Cost and edits that lead from state ``first`` before the rows to ``last`` right after the last one.

    Both sides go on until no cheaper or equally cheap path can be left; of all places where
    they meet at the least cost, the one with the least edits in ASCII order counts.
    """

    def onward(row: int, state: int):
        if row < len(codes):
            yield "I", (row, turn_due(state)), 2
            for edit, after, price in edits(codes[row], state):
                yield edit, (row + 1, after), price

    def back(row: int, state: int):
        if row < len(codes):
            yield from (("I", (row, s), 2) for s in STEPS if turn_due(s) == state)
        if row:
            yield from ((edit, (row - 1, s), price) for s in STEPS for edit, after, price in edits(codes[row - 1], s) if after == state)

    ahead, behind = Search((0, first), 1), Search((len(codes), last), -1)
    ahead.settle(onward)
    behind.settle(back)
    least = float("inf")
    while ahead.next_cost() + behind.next_cost() <= least:
        side, edges = (ahead, onward) if ahead.next_cost() <= behind.next_cost() else (behind, back)
        if side.next_cost() == float("inf"):
            break
        met = side.settle(edges)
        if met in ahead.labels and met in behind.labels:
            least = min(least, ahead.labels[met][0] + behind.labels[met][0])
    crossings = [
        (cost + price + behind.done[node][0], path + edit + behind.done[node][1])
        for start, (cost, path) in ahead.done.items()
        for edit, node, price in onward(*start)
        if node in behind.done
    ]
    return min(crossings, default=None)


def fault_columns(text: Column) -> tuple[Column, Column]:
    """Whether ``text`` has nothing but blanks, and whether it ends without a full stop, question or exclamation mark."""
    end = F.substring(F.rtrim(text, F.lit(BLANKS)), -1, 1)
    return end == "", ~end.isin("", ".", "!", "?")


def marked_rows(rows: DataFrame) -> DataFrame:
    """Rows without their texts: ``key, turn, row, initial, fault``, the first that applies of blank, duplicate and truncated."""
    blank, truncated = fault_columns(F.col("text"))
    content = F.sha2(F.concat_ws("\0", F.length("role"), "role", "text", "key"), 256)
    marked = rows.select("key", "turn", "row", F.substring("role", 1, 1).alias("initial"),
                         blank.alias("blank"), truncated.alias("truncated"), content.alias("content"))
    earliest = F.min(F.struct("turn", "row"))["row"].alias("first")
    repeated = marked.groupBy("content").agg(earliest, F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    fault = F.when(F.col("blank"), "blank").when(F.col("first") != F.col("row"), "duplicate").when(F.col("truncated"), "truncated")
    return look_up(marked, repeated, "content", F.col("row")).select("key", "turn", "row", "initial", fault.alias("fault"))


def edit_code(initial: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return "x"
    code = initial if initial in ("s", "u", "a") else "o"
    return code.upper() if fault == "truncated" else code


BLOCKS = (
    "key string, block long, place long, rows array<long>, codes string, initial string, final string, illegal long, "
    "before array<int>, after array<int>, costs array<long>, edits array<string>"
)


def solve_blocks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Cheapest edits of every block of ``size`` rows of a sorted part, for each state before and after it.

    ``block`` is the id of its first row, ``place`` puts the blocks of a conversation in order.
    """
    part = TaskContext.get().partitionId() << 33

    def solve(rows: list[tuple], count: int, starts: bool) -> tuple:
        initials = [r[2] or "-" for r in rows]
        codes = "".join(edit_code(*r[2:]) for r in rows)
        illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
        paths = [(a, b, *path) for a in ([START] if starts else STEPS) for b in STEPS if (path := cheapest_edits(codes, a, b))]
        return (rows[0][0], rows[0][1], part + count, [r[1] for r in rows], codes, initials[0], initials[-1], illegal, *map(list, zip(*paths)))

    columns = [name.split()[0] for name in BLOCKS.split(", ")]
    held, starts, count = [], False, 0  # starts: the rows held are the first of their conversation for certain
    for batch in batches:
        solved = []
        for row in zip(*(batch[c] for c in ("key", "row", "initial", "fault"))):
            changed = bool(held) and row[0] != held[0][0]
            if changed or len(held) == size:
                solved.append(solve(held, count, starts))
                held, starts, count = [], changed, count + 1
            held.append(row)
        yield pd.DataFrame(solved, columns=columns)
    if held:
        yield pd.DataFrame([solve(held, count, starts)], columns=columns)


CHOICES = "key string, part long, block long, state int, edits string, first long, illegal long, cost long"


def join_blocks(blocks: list[tuple]) -> list[tuple]:
    """Edits and start state of each block of a conversation, with the conversation's illegal pairs and cost.

    Of equally cheap paths to a state the least in ASCII order stays.  Such paths are ranked
    from block to block, so that no long strings are compared.
    """
    illegal, border, reached, history = 0, "", {START: (0, 0)}, []
    for _, initial, final, pairs, *paths in blocks:
        illegal += pairs + (bool(border) and border + initial not in LEGAL)
        border, best = final, {}
        for before, after, cost, edits in zip(*paths):
            if before in reached:
                found = (reached[before][0] + cost, reached[before][1], edits, before)
                best[after] = min(found, best.get(after, found))
        order = sorted({found[1:3] for found in best.values()})
        reached = {state: (found[0], order.index(found[1:3])) for state, found in best.items()}
        history.append({state: found[2:] for state, found in best.items()})
    cost, _, state = min((cost + 2 * MISSING[state], rank, state) for state, (cost, rank) in reached.items())
    chosen, added = [], "I" * MISSING[state]
    for (block, *_), ways in zip(reversed(blocks), reversed(history)):
        edits, state = ways[state]
        chosen.append((block, state, edits + added))
        added = ""
    rows, first = [], 0
    for part, (block, state, edits) in enumerate(reversed(chosen)):
        rows.append((part, block, state, edits, first, illegal, cost))
        first += len(edits) - edits.count("D")
    return rows


def join_conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """:func:`join_blocks` for each conversation; the blocks come in order."""
    columns = [name.split()[0] for name in CHOICES.split(", ")]
    given = ("block", "initial", "final", "illegal", "before", "after", "costs", "edits")
    held, current = [], None
    for batch in batches:
        joined = []
        for key, *block in zip(batch["key"], *(batch[c] for c in given)):
            if held and key != current:
                joined.extend((current, *row) for row in join_blocks(held))
                held = []
            current = key
            held.append(tuple(block))
        yield pd.DataFrame(joined, columns=columns)
    if held:
        yield pd.DataFrame([(current, *row) for row in join_blocks(held)], columns=columns)


def list_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The turns that stay in or are added to each block, in order: the ``row`` they come from and the role they get."""
    given = ("key", "rows", "codes", "state", "edits", "first")
    for batch in batches:
        turns = []
        for key, rows, codes, state, edits, place in zip(*(batch[c] for c in given)):
            source = zip(rows, codes)
            for edit in edits:
                row, code = (None, None) if edit == "I" else next(source)
                if edit != "D":
                    state = STEPS[state][code.lower()] if edit == "K" else turn_due(state)
                    turns.append((key, place, row, edit, None if edit == "K" else ROLES[state]))
                    place += 1
        listed = pd.DataFrame(turns, columns=["key", "place", "row", "edit", "new_role"])
        yield listed.astype({"row": "Int64"})


def repair_conversations(conversations: DataFrame, spark: SparkSession, block_rows: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """A report with a row per conversation, and the repaired turns.

    Takes ``conv_id, turn, role, text``; rows go by turn, missing turns first, and rows of one
    turn as they are read.  A missing role or text counts as one blank; a missing conv_id is a
    conversation of its own.  No rows give no report.

    The report has ``conv_id``; ``gaps``, the turn numbers missing between the lowest and the
    highest; the number of rows by first fault, ``blank``, ``duplicate`` (role and text seen
    before) and ``truncated``; ``illegal``, neighbouring rows whose roles may not follow each
    other; ``cost`` and ``audit``, the edits.  Turns have ``conv_id``, ``place`` from 0,
    ``role``, ``text`` and ``edit`` (K, R or I).
    """
    conv_type = conversations.schema["conv_id"].dataType
    rows = stored(conversations.select(
        F.col("conv_id").cast("string").alias("key"), "turn", F.monotonically_increasing_id().alias("row"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")), spark, "dialogue")
    marked = stored(marked_rows(rows), spark, "dialogue")
    ordered = marked.repartitionByRange("key", "turn", "row").sortWithinPartitions("key", "turn", "row")
    solve = functools.partial(solve_blocks, size=block_rows)
    blocks = stored(ordered.select("key", "row", "initial", "fault").mapInPandas(solve, BLOCKS), spark, "dialogue")
    parts = blocks.drop("rows", "codes").repartition("key").sortWithinPartitions("key", "place")
    chosen = stored(parts.mapInPandas(join_conversations, CHOICES), spark, "dialogue")

    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = marked.groupBy("key").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *faults)
    audit = F.array_join(F.array_sort(F.collect_list(F.struct("part", "edits")))["edits"], "")
    costs = chosen.groupBy("key").agg(F.max("illegal").alias("illegal"), F.max("cost").alias("cost"), audit.alias("audit"))
    report = counts.join(costs.withColumnRenamed("key", "same"), F.col("key").eqNullSafe(F.col("same")))

    turns = blocks.select("key", "block", "rows", "codes").join(chosen.drop("key", "part", "illegal", "cost"), "block").mapInPandas(
        list_turns, "key string, place long, row long, edit string, new_role string")
    kept = turns.where("row is not null").join(rows.select("row", "role", "text"), "row").withColumn("role", F.coalesce("new_role", "role"))
    added = turns.where("row is null").withColumnsRenamed({"new_role": "role"}).withColumn("text", F.lit(""))
    columns = [F.col("key").cast(conv_type).alias("conv_id"), "place", "role", "text", "edit"]
    repaired = kept.select(*columns).unionByName(added.select(*columns))
    return report.select(columns[0], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), repaired


def text_digests(turns: DataFrame, block: int = 1024) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the SHA-256 of a conversation's ``role:text`` lines.

    Turns are joined in blocks first, so that a long conversation reaches its last task in few rows.
    """
    line = F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))
    joined = lambda lines: F.array_join(F.array_sort(F.collect_list(lines))["line"], "\n")
    blocks = turns.groupBy("conv_id", F.floor(F.col("place") / block).alias("place")).agg(joined(line).alias("line"))
    return blocks.groupBy("conv_id").agg(F.sha2(joined(F.struct("place", "line")), 256).alias("repaired_sha256"))
