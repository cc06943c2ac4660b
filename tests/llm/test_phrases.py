"""Phrase mining against plain counting of every phrase, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from segmentflow.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, least, top, covered=100):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[n : n + size]) for n in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for longer, a in frequent.items():
            for size in range(2, len(longer)):
                for n in range(len(longer) - size + 1):
                    inside[longer[n : n + size]] = max(inside[longer[n : n + size]], a)
        rows = []
        for p, a in frequent.items():
            if 100 * inside[p] < covered * a or not inside[p]:
                n = totals[lang]
                score, cut = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]], n))
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(rows)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return found


def made_up_texts():
    chosen = random.Random(11)
    words = ["a", "b", "B", "c", "d", "été", "É", "x\0y", "中文", "e" * 300]
    texts = [(chosen.choice(["en", "fr", None, "und"]), "".join(
        chosen.choice(words) + chosen.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " "]) for _ in range(chosen.randint(0, 80)))) for _ in range(150)]
    return texts + [("en", None), ("en", ""), (None, " .,. "), ("fr", "one two three four five six seven. " * 30), ("en", "same " * 400)]


@pytest.mark.parametrize(("least", "top", "covered"), [(10, 2000, 100), (3, 25, 60)])
def test_phrases_match_plain_counts(spark, least, top, covered):
    texts = made_up_texts()
    table = spark.createDataFrame([(n, *row, "w", 1) for n, row in enumerate(texts)], "doc_id long, lang string, text string, words string, a int")
    found = phrases.mine_phrases(table.repartition(3), spark, least, top, covered)
    assert {tuple(r) for r in found.collect()} == plain_phrases(texts, least, top, covered)


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 9 * 10**14, 7 * 10**17, 10**15 + 1, 10**15 + 3
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long")
    assert row.select(phrases.association("a", "n", "l", "r")).first()[0] == 1000 * a * n // (l * r)


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string"), spark).count() == 0
