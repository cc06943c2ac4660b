"""Personal data that no strict pattern covers.  All people, addresses and numbers here are made up."""

import random

from segmentflow.llm import personal

PEOPLE = ["Anna Keller", "John Marsh", "Pedro Alarcón", "Claire Dubois", "Thomas van Dyk", "Mary K. Holt", "Jürgen Brandt"]
STREETS = ["12 Baker Street, London", "Lindenallee 7, 10115 Berlin", "8 rue de la Forge, Lyon", "Calle de Olmo 31, Madrid", "440 Old Mill Road"]
#: (text with {} for the span, kind, spans)
TRUE = [
    ("Dear {}, thank you for the parcel.", "name", PEOPLE),
    ("my name is {} and I was there", "name", PEOPLE),
    ("The report was signed {}.", "name", PEOPLE),
    ("We met Dr. {} yesterday.", "name", ["Okafor", "Anna Keller", "Lindqvist"]),
    ("Her address is {}", "address", STREETS),
    ("Please deliver to {}.", "address", STREETS),
    ("call me on {} tonight", "phone", ["(555) 010-4477", "555-010-9912", "555 010 3141"]),
    ("write to {} please", "email", ["jo.marsh [at] example [dot] org", "keller(at)example.com"]),
    ("his social security number: {}.", "ssn", ["123-45-6789", "321-54-9876"]),
]
FALSE = [
    "He studied at Thomas Jefferson University for years.", "The Martin Martin record was played.", "Order 555-010-4477-22 was shipped.",
    "Version 300.400.500.600 of the build", "card 4111 1111 1111 1112 is not valid", "The The Der Der Les Les", "In 1912 The Great War Began",
    "invoice page id 000-12-3456 of the build", "See New York Times and Old Mill Stories.", "", None,
]


def test_planted_personal_data_is_found(spark):
    chosen, rows, planted = random.Random(3), [], {}
    for n in range(600):
        if n % 3:
            form, kind, spans = chosen.choice(TRUE)
            span = chosen.choice(spans)
            start = form.index("{}")
            length = len(span.split(",")[0]) if kind == "address" else len(span)
            planted[n] = f"{kind}:{start}:{start + length}"
            rows.append((n, form.format(span)))
        else:
            rows.append((n, chosen.choice(FALSE)))
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), spark).collect()
    got = {(r["doc_id"], span) for r in found for span in r["spans"].split(",") if span}
    want = set(planted.items())
    texts = dict(rows)
    missed, wrong = ({(texts[n], span) for n, span in part} for part in (want - got, got - want))
    assert len(got & want) >= 0.95 * len(want), missed
    assert len(got & want) >= 0.95 * len(got), wrong


def test_what_fails_its_format_is_never_reported(spark):
    texts = ["credit card 4111 1111 1111 1112", "login from ip address 10.20.30.999", "phone +12 34"] * 50
    rows = personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark).collect()
    assert {r["spans"] for r in rows} == {""}


def test_a_number_that_fits_several_patterns_is_reported_once(spark):
    text = "Call Dr. Anna Keller on +1 (555) 010-4477"
    rows = personal.find_personal_data(spark.createDataFrame([(n, text) for n in range(30)], "doc_id long, text string"), spark).collect()
    assert {(r["n_phone"], r["spans"]) for r in rows} == {(1, "name:9:20,phone:24:41")}


def test_long_texts_of_capitals_and_digits_take_linear_time(spark):
    texts = ["Anna " * 200_000, "A" * 1_000_000, "12 Aa " * 150_000, "Anna van der " * 80_000, "a@b.c 1" * 100_000]
    rows = personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark).collect()
    assert len(rows) == len(texts)
