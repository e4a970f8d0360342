"""The stages of the corpus pipeline on small made-up rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    # Made up for the test: ids that are missing, repeated, and shared by different texts.
    say = lambda topic: " ".join(f"{topic}{i}" for i in range(40))
    rows = [
        (None, say("a")), (None, say("a")), (1, say("b")), (1, say("b")), (2, say("b")), (2, say("c")),
        (None, say("d")), (3, say("d")), (None, None),
    ]
    df = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    wanted = Counter([(None, say("a")), (1, say("b")), (2, say("c")), (3, say("d")), (None, None)])
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
        assert Counter((r.doc_id, r.text) for r in stage(spark, df, "").collect()) == wanted


def test_texts_stay_if_no_document_has_a_language_label(spark):
    df = spark.createDataFrame([(1, "some words", None), (2, "12 !?", None), (3, None, None), (None, "\n語", None)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, df, "").collect()} == {1, None}


@pytest.mark.parametrize("name", ["row_key", "rank", "row", "kept", "score", "lang_pred", "n_words", "in_text", "node"])
def test_columns_of_any_name_are_carried_along(spark, name):
    say = lambda topic, n=60: " ".join(f"{topic}{i}" for i in range(n))
    rows = [(1, say("a"), "en", 7), (2, say("b"), None, 7), (3, say("a"), "en", 7), (4, say("a", 3), "en", 7), (5, None, "en", 7)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {name} int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", name]
    assert sorted(map(tuple, docs.collect())) == [(1, say("a"), "en", 7), (2, say("b"), "en", 7)]


def test_whole_pipeline_keeps_one_document_of_each_text(spark, workdir):
    say = lambda topic: " ".join(f"{topic}{i}" for i in range(60))
    rows = [(i, say("abcdefgh"[i % 8]), "en", i, i) for i in range(40)] + [(50, "x " * 80, "en", 1, 1), (51, "", "en", 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, row_key int, kept int")
    docs.write.parquet(f"{workdir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, workdir)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(range(8))
    docs.where(F.lit(False)).write.mode("overwrite").parquet(f"{workdir}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{workdir}/none").count() == 0
