"""Language identification: held-out accuracy, odd texts and rejection."""

import numpy as np
from pyspark.sql import functions as F

from tollgate.llm import language_id
from tollgate.sources.tables import read_table


def test_counts_do_not_depend_on_blocks(monkeypatch):
    text = "Hello, wörld -- 12 ABC! " * 50
    whole = language_id.gram_counts(text)
    monkeypatch.setattr(language_id, "CHARS_AT_ONCE", 7)
    assert (language_id.gram_counts(text) == whole).all()
    assert not language_id.gram_counts("12 -- !").any() and not language_id.gram_counts(None).any()


def test_held_out_accuracy(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rows = language_id.document_languages(docs, F.col("doc_id") % 4 == 2).join(docs, "doc_id").where("held_out").toPandas()
    assert len(rows) == 250
    assert (rows.lang_pred == rows.lang).mean() > 0.97
    assert rows.score.between(0, 1).all()
    assert rows.accepted.mean() > 0.99


def test_untaught_languages_are_rejected(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    for left_out in ("de", "en", "fr"):
        model = language_id.learn_languages(docs.where(F.col("lang") != left_out))
        found = docs.where(F.length("text") > 500).withColumn("ok", language_id.identify_language("text", model)["accepted"])
        share = {r.taught: r.ok for r in found.groupBy((F.col("lang") != left_out).alias("taught")).agg(F.avg(F.col("ok").cast("int")).alias("ok")).collect()}
        assert share[False] < 0.05 and share[True] > 0.99, (left_out, share)


def test_odd_texts_and_rejection(spark):
    latin = [("the cat and the dog went to the house " * 3, "en"), ("der Hund und die Katze sind im Haus " * 3, "de")] * 20
    labelled = spark.createDataFrame([*latin, (None, "en"), ("no label", None), ("123", "de")], "text string, lang string")
    model = language_id.learn_languages(labelled, clusters=2)
    assert set(model.languages) == {"en", "de"}
    texts = [None, "", "42 !?", "the dog and the house", "und der Hund im Haus", "Привет, как дела сегодня", "the dog " * 100_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "lang long, text string")
    got = [r.f for r in frame.select("lang", language_id.identify_language("text", model).alias("f")).orderBy("lang").collect()]
    assert [g.lang for g in got[:3]] == ["und"] * 3 and not any(g.accepted or g.score for g in got[:3])
    assert [g.lang for g in got[3:5]] == ["en", "de"] and got[3].accepted and got[4].accepted
    assert not got[5].accepted
    assert got[6].lang == "en"


def test_no_labels_and_no_rows(spark):
    nothing = spark.createDataFrame([], "text string, lang string")
    model = language_id.learn_languages(nothing)
    frame = spark.createDataFrame([("some text",)], "text string")
    found = frame.select(language_id.identify_language("text", model).alias("f")).first().f
    assert (found.lang, found.score, found.accepted) == ("und", 0.0, False)
    assert frame.limit(0).select(language_id.identify_language("text", model)).count() == 0
    assert np.isfinite(model.idf).all()
