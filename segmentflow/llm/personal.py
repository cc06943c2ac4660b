"""Personal data in texts by weak supervision.

Patterns and lists of given names, titles and street words propose candidate spans.  Labelers
vote on each: its format, gazetteers (names, places, prefixes, endings), the words before it and
what it touches.  Expectation maximisation estimates how reliable each labeler is without any
hand-made label, and the resulting probabilities train a classifier of spans, which also sees
traits that no labeler votes on.  Spans that pass a full format check are always reported; the
classifier adds names, street addresses and loosely written e-mail addresses and numbers that
only the other evidence supports.  What fails a format check is never reported.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.llm.common import stored

KINDS = ("email", "ip", "card", "phone", "ssn", "name", "address")
LABELERS, TRAITS = 4, 3
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SPELLED_EMAIL = re.compile(r"(?<![\w.])[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,64} ?(?:\.|[\[(]dot[\])]) ?[A-Za-z]{2,10}\b", re.A)
LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")
SSN = re.compile(r"(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
#: Words that speak for a kind when they stand shortly before a span, and words that speak against any.
CONTEXT = {
    "email": re.compile(r"mail|contact|write|kontakt|correo|courriel"),
    "ip": re.compile(r"\bip\b|address|host|server|login"),
    "card": re.compile(r"card|visa|master|amex|credit|karte|carte|tarjeta"),
    "phone": re.compile(r"phone|\btel|call|fax|mobile|cell|telefon|llam"),
    "ssn": re.compile(r"ssn|social|security"),
    "name": re.compile(
        r"(?:\b(?:mr|mrs|ms|miss|dr|prof|herrn?|frau|monsieur|madame|mme|señora?|sra?)\.? |dear |name(?: is|:) |contact |regards,\s|signed |"
        r"liebe[r]? |heiße |cher |chère |appelle |llamo |estimad[oa] |by |from )$"
    ),
    "address": re.compile(r"address|live[sd]? at|resid|deliver|ship|wohn|anschrift|adresse|habite|domicil|vive|dirección"),
}
AGAINST = re.compile(r"version|order|isbn|invoice|serial|build|page|\bid\b|part no")
#: First digits of payment cards, top-level domains of common addresses, networks that are nobody's own.
CARD_PREFIX = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65|35")
COMMON_DOMAIN = re.compile(r"(?i)[.\])](?:com|org|net|edu|gov|io|de|fr|es|uk|eu)$")
RESERVED_IP = re.compile(r"(?:0|10|127|169\.254|192\.168|172\.(?:1[6-9]|2[0-9]|3[01])|22[4-9]|2[3-5][0-9])\.")
#: Common given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
    Adam Alan Alexander Alice Amanda Amy Andrea Andrew Angela Anna Anne Anthony Antonio Barbara Benjamin Brian Camille Carlos
    Carmen Caroline Catherine Charles Charlotte Christian Christine Christopher Claire Claudia Daniel David Deborah Dennis
    Diego Donald Dorothy Edward Elena Elizabeth Emily Emma Eric Eva Felix Fernando Francisco François Frank Franziska George
    Gisela Hannah Hans Heather Heinz Helen Henry Ines Isabel Jack Jacob Jacques James Jan Jane Javier Jean Jennifer Jessica
    Joan John Jonas Jonathan José Joseph Joshua Juan Julia Julie Jürgen Karen Karl Katharina Kevin Klaus Laura Linda Lisa
    Louis Lucas Lucía Luis Manuel Margaret Maria María Marie Mark Martin Mary Matthew Michael Michelle Miguel Monika Nancy
    Nicolas Nicole Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Rachel Rebecca Richard Robert Sabine Samuel
    Sandra Sarah Sophie Stefan Stephen Steven Susan Thomas Ursula William Wolfgang
""".split())
TITLED = re.compile(
    r"(?<!\w)(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?)\.? ((?:[A-ZÀ-Þ][\w'’-]{1,24} )?[A-ZÀ-Þ][\w'’-]{1,24})(?!\w)"
)
GIVEN = re.compile(r"(?<!\w)[A-ZÀ-Þ][a-zß-ÿ]{1,14}(?= [A-ZÀ-Þvd])")
SURNAME = re.compile(r" (?:[A-Z]\. )?(?:(?:van|von|de|del|der|la|di) ){0,2}[A-ZÀ-Þ][\w'’-]{1,24}(?!\w)")
#: Words after a name that make it an institution or a place.
INSTITUTION = re.compile(r" (?:University|College|School|Hospital|Airport|Street|Road|Avenue|Award|Prize|Foundation|Museum|Inc|Ltd|LLC|GmbH|AG|SA)\b")
STREET = re.compile(
    r"(?<!\w)(?:[0-9]{1,5}[A-Za-z]? (?:[A-Z][\w'’]{1,24} ){1,3}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Square|Terrace|Way)"
    r"|[A-ZÄÖÜ][a-zäöüß]{1,24}(?:straße|strasse|weg|platz|allee|gasse) [0-9]{1,4}[a-z]?"
    r"|[0-9]{1,4},? (?:rue|avenue|boulevard|chemin|quai|impasse) (?:(?:de|du|des|la|le|les) ){0,2}[A-ZÀ-Þ][\w'’-]{1,24}"
    r"|(?:Calle|Avenida|Plaza|Paseo|Camino) (?:(?:de|del|la|las|los) ){0,2}[A-ZÀ-Þ][\w'’-]{1,24},? [0-9]{1,4})(?!\w)"
)
#: What follows a street in a postal address: a postal code or a large city.
PLACE = re.compile(
    r"[,\s]{1,3}(?:[0-9]{4,5}\b|[A-Z]{1,2}[0-9]{1,2}[A-Z]? [0-9][A-Z]{2}\b|(?:London|Manchester|Birmingham|Dublin|New York|Boston|Chicago|Houston|"
    r"Los Angeles|San Francisco|Seattle|Toronto|Sydney|Berlin|Hamburg|München|Köln|Frankfurt|Stuttgart|Wien|Zürich|Paris|Lyon|Marseille|Toulouse|"
    r"Bruxelles|Genève|Madrid|Barcelona|Valencia|Sevilla|México|Bogotá|Lima|Buenos Aires)\b)"
)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, leftmost first; looks outwards from each @, so the time is linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def candidates(text: str) -> Iterator[tuple[int, int, int, int]]:
    """``(start, kind, end, format vote)``: 1 for a full format, -1 for one whose check fails, 0 for a looser one."""
    for start, end in emails(text):
        yield start, 0, end, 1
    for m in SPELLED_EMAIL.finditer(text) if "at" in text and ("[at" in text or "(at" in text) else ():
        yield m.start(), 0, m.end(), 0
    done = 0
    for m in TITLED.finditer(text):
        yield m.start(1), 5, m.end(), 0
    for m in GIVEN.finditer(text):
        surname = SURNAME.match(text, m.end()) if m.start() >= done and m[0] in GIVEN_NAMES else None
        if surname:
            done = surname.end()
            yield m.start(), 5, done, 0
    if not DIGIT.search(text):
        return
    for m in STREET.finditer(text):
        yield m.start(), 6, m.end(), 0
    for m in IP.finditer(text) if "." in text else ():
        if m[1]:
            yield m.start(), 1, m.end(), 1 if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split(".")) else -1
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if len(m[0]) >= 12 else ""
        if 12 <= len(digits) <= 19:
            yield m.start(), 2, m.end(), 1 if passes_luhn(digits) else -1
    for m in PHONE.finditer(text) if "+" in text else ():
        digits = sum(map(str.isdigit, m[0]))
        yield m.start(), 3, m.end(), 1 if 9 <= digits <= 15 else -1
    for m in LOCAL_PHONE.finditer(text):
        yield m.start(), 3, m.end(), 0
    for m in SSN.finditer(text):
        yield m.start(), 4, m.end(), 0


def votes(text: str, start: int, kind: int, end: int, format_vote: int) -> list[int]:
    """One vote per labeler: 1 for personal data, -1 against, 0 for no opinion."""
    span, before = text[start:end], text[max(0, start - 40) : start].lower()
    if kind == 0:
        known = 1 if COMMON_DOMAIN.search(span) else 0
    elif kind == 1:
        known = -1 if RESERVED_IP.match(span) else 1
    elif kind == 2:
        known = 1 if CARD_PREFIX.match(span) else -1
    elif kind == 3:
        known = 1 if span[0] in "+(" else 0
    elif kind == 5:
        known = 1 if span.split(" ")[0] in GIVEN_NAMES else 0
    elif kind == 6:
        known = 1 if PLACE.match(text, end) else 0
    else:
        known = -1 if span[:3] in ("000", "666") or span[0] == "9" else 0
    context = 1 if CONTEXT[KINDS[kind]].search(before) else -1 if AGAINST.search(before) else 0
    joined = text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum()
    if kind == 5:
        joined = INSTITUTION.match(text, end) is not None or len(set(span.split(" "))) < len(span.split(" "))
    return [format_vote, known, context, -1 if joined else 1]


def traits(text: str, start: int, end: int) -> list[int]:
    """What no labeler votes on: the character before the span, its length and the character after it."""
    before, after = text[max(0, start - 2) : start].strip()[-1:], text[end : end + 1]
    return [
        0 if not before else 1 if before in ":(<[=" else -1,
        -1 if end - start < 12 else 0 if end - start < 20 else 1,
        0 if after.isspace() else 1 if not after or after in ".,;:!?)>]" else -1,
    ]


def encode(kind: int, given: list[int], seen: list[int] = [0] * TRAITS) -> int:
    """The kind, all votes and all traits as one number."""
    for value in [*given, *seen]:
        kind = kind * 3 + value + 1
    return kind


def decode(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kind, and votes and traits plus one, of each code."""
    size = LABELERS + TRAITS
    return codes // 3**size, np.stack([codes // 3 ** (size - 1 - n) % 3 for n in range(size)], axis=1)


def reliabilities(codes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each code's spans are personal data, by expectation maximisation.

    Labelers are taken as independent given the truth; each has a probability for every
    vote under either truth, and each kind has its share of true spans.
    """
    kinds, given = decode(codes)
    truth = np.clip((given[:, :LABELERS] - 1).sum(axis=1) / LABELERS / 2 + 0.5, 0.05, 0.95)
    for _ in range(rounds):
        odds = np.zeros(len(codes))
        for kind in np.unique(kinds):
            own = kinds == kind
            share = (counts[own] @ truth[own] + 1) / (counts[own].sum() + 2)
            odds[own] = np.log(share / (1 - share))
        for n in range(LABELERS):
            seen = np.array([[counts @ (side * (given[:, n] == v)) + 1 for v in range(3)] for side in (truth, 1 - truth)])
            chance = seen / seen.sum(axis=1, keepdims=True)
            odds += np.log(chance[0] / chance[1])[given[:, n]]
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def train_classifier(codes: np.ndarray, counts: np.ndarray, truth: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Score of every possible code: logistic regression on the kind, the votes and the traits, fitted to ``truth``."""
    def features(c: np.ndarray) -> np.ndarray:
        kinds, given = decode(c)
        return np.hstack([np.eye(len(KINDS))[kinds], *[np.eye(3)[column] for column in given.T]])

    x, weights = features(codes), np.zeros(len(KINDS) + 3 * (LABELERS + TRAITS))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (truth - p)) - ridge * weights
        weights += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return 1 / (1 + np.exp(-np.clip(features(np.arange(len(KINDS) * 3 ** (LABELERS + TRAITS))) @ weights, -30, 30)))


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(documents: DataFrame, spark: SparkSession, threshold: float = 0.5) -> DataFrame:
    """Per document: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``, ``spans``.

    The counts and ``base_sha256`` are of the spans that pass a full format check.  ``spans``
    lists those and the looser ones that the classifier scores at ``threshold`` or more, unless
    they overlap one or an earlier looser one, as ``kind:start:end`` by start, in characters, the end exclusive.  Null and
    empty texts have none; repeated rows each get a row.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                base, other, codes, text = [], [], [], text or ""
                found = sorted(candidates(text), key=lambda c: (c[3] != 1, c[0], -c[2]))
                taken = [(c[0], c[2]) for c in found if c[3] == 1]
                ends = list(accumulate((end for _, end in sorted(taken)), max))
                starts, done = sorted(start for start, _ in taken), 0
                for start, kind, end, vote in found:
                    if vote != 1:
                        before = bisect_left(starts, end)  # spans of a full format that start before this one ends
                        if start < done or before and ends[before - 1] > start:
                            continue
                        done = end
                    code = encode(kind, votes(text, start, kind, end, vote), traits(text, start, end))
                    codes.append(code)
                    if vote == 1:
                        base.append((start, kind, end))
                    elif vote == 0:
                        other.append((start, kind, end, code))
                rows.append((
                    doc_id, *[sum(b[1] == kind for b in base) for kind in range(4)],
                    hashlib.sha256(listed(base).encode()).hexdigest(), sorted(base), other, codes,
                ))
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "base", "other", "codes"]
    span = "start: bigint, kind: int, end: bigint"
    schema = (
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_email long, n_ip long, n_card long, n_phone long, "
        f"base_sha256 string, base array<struct<{span}>>, other array<struct<{span}, code: int>>, codes array<int>"
    )
    found = stored(documents.select("doc_id", "text").mapInPandas(scan, schema), spark, "personal")
    seen = found.select(F.explode("codes").alias("code")).groupBy("code").count().toPandas()  # a row per code at most
    codes, counts = seen["code"].to_numpy(dtype=int), seen["count"].to_numpy(dtype=float)
    scores = train_classifier(codes, counts, reliabilities(codes, counts))
    accepted = F.array(*[F.lit(int(c)) for c in codes if scores[c] >= threshold]).cast("array<int>")
    added = F.transform(F.filter("other", lambda s: F.array_contains(accepted, s["code"])), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    kinds = F.array(*map(F.lit, KINDS))
    return found.select(*names[:6], F.array_join(F.transform(
        F.array_sort(F.concat("base", added.cast(f"array<struct<{span}>>"))),
        lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string")),
    ), ",").alias("spans"))
