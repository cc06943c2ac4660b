"""Piece ids against the tokenizer's own library, on made-up texts and a sample table."""

import os
import random

import pytest
from pyspark.sql import functions as F

from segmentflow.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder(model_file):
    return pieces.PieceEncoder(model_file)


def test_odd_texts_get_the_library_ids(encoder):
    chosen = random.Random(1)
    parts = ["the", "in", "er", " ", "  ", "\n", "\t", "é", "日本", "👍", "a", "b", "s", "t", ".", "<0x0A>", "</s>", "\0", "▁", "́", "12", "ing", "\r\n", "ة"]
    texts = ["".join(chosen.choice(parts) for _ in range(chosen.randint(0, 40))) for _ in range(3000)]
    texts += [unit * n for n in (1, 7, 33, 300) for unit in (" ", "x", "ab", "▁", "\n", " a")] + ["word" * 50_000]
    assert [encoder.encode(t) for t in texts] == encoder.processor.encode(texts, num_threads=1)


def test_a_word_is_split_once_whatever_marks_follow(model_file):
    encoder = pieces.PieceEncoder(model_file)
    words, split = [], encoder.split
    encoder.split = lambda word: words.append(word) or split(word)
    encoder.encode("word word, word. word! word;")
    assert sorted(words) == ["!", ",", ".", ";", "▁word"]


def test_border_check_equals_merging_in_full(encoder):
    chosen = random.Random(2)
    known = list(encoder.heads)
    alike = [p for p in known if len(set(p)) <= 2]
    for n in range(20_000):
        left, right = chosen.choices(known if n % 3 else alike, k=2)
        assert encoder.fit(left, right) == (encoder.merge(left + right) == [left, right])


def test_documents_round_trip(spark, data_dir, model_file):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", F.lit(1).alias("ids"))
    odd = spark.createDataFrame([(-1, None, 1), (-2, "", 1), (-2, "", 1), (None, "a", 1)], documents.schema)
    encoded = pieces.encode_texts(documents.union(odd), model_file).join(documents, "doc_id", "left").collect()
    library = pieces.PieceEncoder(model_file).processor
    assert len(encoded) == documents.count() + 4
    for row in encoded:
        text = row["text"] if row["doc_id"] is not None else "a"
        assert (row["ids"], row["decoded"]) == (library.encode(text or "", add_eos=True), text or "")
    assert pieces.encode_texts(documents.limit(0), model_file).count() == 0
