"""Secrets in texts: known formats, and strings whose characters look random.

The random-looking strings are found by the Shannon entropy of a window that slides over
each candidate string.  The counts of the characters in the window are kept and updated
as one character enters and one leaves; the threshold depends on the class of characters
that the string is written in, and is what nearly all random strings of that class reach.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentflow.llm.common import let, running_sums

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_HEAD = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Classes of characters, the narrowest first, and how many different characters each has.
CLASSES = (
    (r"^[0-9]+$", 10), (r"^([0-9a-f]+|[0-9A-F]+)$", 16), (r"^([a-z]+|[A-Z]+)$", 26), (r"^([a-z0-9]+|[A-Z0-9]+)$", 36), (r"^[A-Za-z]+$", 52), (r"", 62),
)
#: Share of the random windows of a class that may stay below its threshold.
MISSED = 0.01
#: Part of a path or name.  Without a capital it is shorter than the window, so a key of letters alone is none.
WORD = r"([A-Z][a-z]+([A-Z][a-z]{2,})*+|[a-z]{1,19}([A-Z][a-z]{2,})*+|[A-Z]{1,19}|[0-9]{1,4})"
#: Harmless strings: UUIDs, dates, paths and words joined by dashes, underscores or capitals, long
#: words (at most one of the rare letters j, k, q, v, w, x, y and z), placeholders.  Groups repeat without backtracking (*+),
#: which would need stack for every repeat.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}",
    rf"^[/_=-]?{WORD}([/_=-]+{WORD})*+[/_=-]?$",
    r"^(?=([a-z]+|[A-Z]+)$)(?i:[a-ilm-pr-u]*+[a-z]?+[a-ilm-pr-u]*+)$",
    r"(?i)example|placeholder|changeme|x{6}|0{8}|12345678",
)


def partitions(total: int, largest: int) -> Iterator[list[int]]:
    """Every way to write ``total`` as a sum of falling numbers up to ``largest``."""
    if total == 0:
        yield []
    for first in range(min(total, largest), 0, -1):
        for rest in partitions(total - first, first):
            yield [first, *rest]


def random_entropy(letters: int, missed: float = MISSED, window: int = WINDOW) -> float:
    """Bits per character that all but a share ``missed`` of random windows over ``letters`` characters reach.

    Exact: the windows are counted by how often each of their characters occurs.
    """
    shares = []
    for counts in partitions(window, window):
        if len(counts) <= letters:
            orders = math.factorial(window) // math.prod(map(math.factorial, counts))
            choices = math.perm(letters, len(counts)) // math.prod(map(math.factorial, Counter(counts).values()))
            shares.append((math.log2(window) - sum(c * math.log2(c) for c in counts) / window, orders * choices / letters**window))
    below = 0.0
    for bits, share in sorted(shares):
        below += share
        if below > missed:
            return bits - 1e-9  # sums in another order differ in the last digits
    return 0.0


def matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (in characters) and ``text`` of the pattern's matches, leftmost first.

    The texts between the matches and the matches themselves add up to the positions.
    """
    empty = F.expr("array()").cast("array<struct<start: bigint, end: bigint, text: string>>")

    def placed(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        before = running_sums(F.zip_with(F.transform(between, F.length), F.transform(found, F.length), lambda gap, own: gap + F.coalesce(own, F.lit(0))))
        start = lambda sums, gaps, i: (sums[i] + F.length(gaps[i])).cast("long")
        return let(F.struct(before.alias("sums"), between.alias("gaps")), lambda p: F.transform(found, lambda m, i: F.struct(
            start(p["sums"], p["gaps"], i).alias("start"),
            (start(p["sums"], p["gaps"], i) + F.length(m)).alias("end"),
            m.alias("text"),
        )))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(empty))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    With c of the window's n characters alike, the entropy is log n - sum(c log c) / n.
    The sum changes only by the counts of the character that enters and the one that leaves.
    """
    term = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])

    def slide(codes: Column) -> Column:
        alphabet = F.array_distinct(codes)

        def step(a: Column, i: Column, letters: Column) -> Column:
            enters = F.array_position(letters, codes[i]).cast("int")
            leaves = F.when(i >= window, F.array_position(letters, codes[F.greatest(i - window, F.lit(0))]).cast("int")).otherwise(F.lit(0))
            counts = F.transform(a["counts"], lambda c, n: c + F.when(n + 1 == enters, 1).otherwise(0) - F.when(n + 1 == leaves, 1).otherwise(0))
            count = lambda at: F.element_at(a["counts"], F.greatest(at, F.lit(1)))
            gained = let(count(enters), lambda c: term[c + 1] - term[c])
            lost = F.when(leaves > 0, let(count(leaves), lambda c: term[F.greatest(c - 1, F.lit(0))] - term[c])).otherwise(0.0)
            total = a["total"] + F.when(enters == leaves, 0.0).otherwise(gained + lost)
            return let(total, lambda t: F.struct(
                counts.alias("counts"), t.alias("total"),
                F.when(i >= window - 1, F.least(a["least"], t)).otherwise(a["least"]).alias("least"),
            ))

        return let(alphabet, lambda letters: F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1),
            F.struct(F.transform(letters, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("total"), F.lit(1e9).alias("least")),
            lambda a, i: step(a, i, letters),
            lambda a: F.lit(math.log2(window)) - a["least"] / window,
        ))

    return F.when(F.length(value) >= window, let(F.split(value, ""), lambda c: slide(F.filter(c, lambda x: x != "")))).otherwise(F.lit(0.0))


def looks_random(value: Column) -> Column:
    """Whether a string's entropy reaches the threshold of its characters' class and no allow-list rule fits."""
    threshold = F.lit(random_entropy(CLASSES[-1][1]))
    for pattern, letters in reversed(CLASSES[:-1]):
        threshold = F.when(value.rlike(pattern), random_entropy(letters)).otherwise(threshold)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return F.when(allowed, False).otherwise(highest_entropy(value) >= threshold)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``, ``spans``.

    Assignments to a secret's name need a value of 8 characters, access keys 16, hexadecimal
    strings 32.  ``spans`` lists ``kind:start:end`` by start, in characters and with the end
    exclusive: these three kinds and ``entropy``, a random-looking string that overlaps none
    of them.  ``base_sha256`` is the SHA-256 of the list without ``entropy``.  Null and empty
    texts have no spans; repeated rows each get a row.
    """
    span = lambda n: lambda m: F.struct(m["start"].alias("start"), F.lit(n).alias("kind"), m["end"].alias("end"))
    text = F.coalesce("text", F.lit(""))
    long_enough = lambda m: F.length(F.regexp_replace(m["text"], ASSIGN_HEAD, "")) >= 8
    found = documents.select(
        "doc_id",
        F.transform(F.filter(matches(text, ASSIGN), long_enough), span(0)).alias("assign"),
        F.transform(matches(text, ACCESS), span(1)).alias("access"),
        F.transform(matches(text, HEX), span(2)).alias("hex"),
        matches(text, CANDIDATE).alias("candidates"),
    ).withColumn("base", F.array_sort(F.concat("assign", "access", "hex")))
    apart = lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    random = F.filter("candidates", lambda m: F.when(apart(m), looks_random(m["text"])).otherwise(False))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.array(*map(F.lit, KINDS))[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", F.transform(random, span(3))))).alias("spans"),
    )
