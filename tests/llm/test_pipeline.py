"""The corpus pipeline from documents to packed sequences."""

import corpus_pipeline


def test_documents_stay_when_none_has_a_language(spark):
    rows = [(1, "some words"), (2, "été"), (3, "12 ½ !"), (4, ""), (5, None), (6, "中文")]
    docs = spark.createDataFrame([(n, t, None) for n, t in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(1, "some words", None), (2, "été", None), (6, "中文", None)]


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = corpus_pipeline.run(spark, root)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_columns_named_like_predictions_stay_as_they_are(spark):
    rows = [(1, "some words", "en", 0.5, "x", "d"), (2, "more words", None, None, "y", "e"), (3, "12", None, 1.0, "z", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string, document string")
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], (2, "more words", "en", None, "y", "e")]
