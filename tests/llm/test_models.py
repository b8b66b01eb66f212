"""Learned scores: accuracy on held-out documents, and defined results for odd rows."""

import os
import random
import zlib

import pytest
from corpora import LETTERS, SCHEMA, frame, odd_rows
from pyspark.sql import functions as F

from keyflow.llm.labels import held_out
from keyflow.llm.language import document_languages, language_model, language_of
from keyflow.llm.quality import document_quality, quality_model, quality_score
from keyflow.llm.toxicity import document_toxicity, toxicity_score, train


@pytest.fixture(scope="module")
def large(data_root):
    return os.path.join(data_root, "sf0.1")


def on_unseen(spark, result, folder, table, label):
    """Predictions and labels of the held-out rows."""
    known = spark.read.parquet(f"{folder}/{table}.parquet").select("doc_id", label).filter(F.col(label).isNotNull())
    return result.filter("held_out").join(known, "doc_id").toPandas()


def test_folds_follow_the_checksum_of_the_id(spark):
    df = spark.range(200).select("id", held_out(F.col("id")).alias("out"))
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 3 == 1) for r in df.collect())


def test_quality_on_held_out_documents(spark, large):
    rows = on_unseen(spark, document_quality(spark, large), large, "labels", "quality")
    assert (rows.predicted == rows.quality).mean() > 0.98


def test_toxicity_on_held_out_documents(spark, large):
    rows = on_unseen(spark, document_toxicity(spark, large), large, "labels", "toxic")
    toxic, flagged = rows[rows.toxic == 1], rows[rows.predicted == 1]
    assert toxic.predicted.mean() > 0.8
    assert flagged.toxic.mean() > 0.95


def test_language_on_held_out_documents(spark, large):
    rows = on_unseen(spark, document_languages(spark, large), large, "documents", "lang")
    assert (rows.lang_pred == rows.lang).mean() > 0.99


def test_a_text_in_two_languages_names_both(spark, large):
    docs = spark.read.parquet(f"{large}/documents.parquet").filter("length(text) between 500 and 2000")
    model = language_model(docs.filter("lang is not null"))
    one, two = (docs.filter(F.col("lang") == name).orderBy("doc_id").first().text for name in ("en", "de"))
    row = spark.createDataFrame([(one[:500] + " " + two[:500],)], "text string").select(
        language_of(model, F.col("text")).alias("found")).first().found
    assert {"en", "de"} <= set(row.languages)


def made_up_languages(spark, rng, count):
    """A model of made-up languages, each written with four letters of its own, and a text of 200 words in each."""
    texts = {f"l{k}": " ".join("".join(rng.choices(LETTERS[4 * k : 4 * k + 4], k=rng.randint(1, 6))) for _ in range(200)) for k in range(count)}
    known = spark.createDataFrame([(k, t, name) for k, (name, t) in enumerate(texts.items())], "doc_id long, text string, lang string")
    return language_model(known), texts


def test_a_text_with_a_single_letter_has_a_language(spark):
    model, _ = made_up_languages(spark, random.Random(1), 3)
    texts = spark.createDataFrame([("A.",), ("e",), (" I",), ("7.",), ("",)], "text string")
    found = [r.found for r in texts.select(language_of(model, F.col("text")).alias("found")).collect()]
    assert [f.lang for f in found] == ["l0", "l1", "l2", "und", "und"]
    assert all(f.share > 0 and f.languages for f in found[:3])


def test_a_text_in_many_languages_names_them_all(spark):
    model, texts = made_up_languages(spark, random.Random(2), 6)
    rows = [(" ".join(list(texts.values())[:count]),) for count in range(1, 7)]
    found = spark.createDataFrame(rows, "text string").select(language_of(model, F.col("text")).alias("found")).collect()
    for count, r in enumerate(found, 1):
        assert sorted(r.found.languages) == list(texts)[:count]
        assert abs(r.found.share - 1 / count) < 0.02


def scored(docs, column):
    return {r.doc_id: r.score for r in docs.select("doc_id", column.alias("score")).collect()}


def test_odd_rows_get_scores(spark):
    docs = frame(spark, {i: f"text number {i}" for i in range(20)}, clash=("label", "score"))
    sample = docs.select("text", (F.col("doc_id") % 2).alias("label")).filter("label is not null and text is not null")
    for column in (quality_score(quality_model(sample), F.col("text")), toxicity_score(train(sample), F.col("text"))):
        found = scored(docs, column)
        assert len(found) == 20 + len({r[0] for r in odd_rows()})
        assert all(0 <= s <= 1 for s in found.values())
        assert found[9001] == found[9002]


def test_models_without_examples_still_score(spark):
    none = spark.createDataFrame([], "text string, label int")
    docs = frame(spark, {1: "some text"})
    assert set(scored(docs, quality_score(quality_model(none), F.col("text"))).values()) == {0.5}
    assert set(scored(docs, toxicity_score(train(none), F.col("text"))).values()) == {0.5}
    unknown = docs.select(language_of(language_model(spark.createDataFrame([], SCHEMA)), F.col("text")).alias("f"))
    assert {r.f.lang for r in unknown.collect()} == {"und"}


def test_models_score_an_empty_table(spark):
    docs, sample = spark.createDataFrame([], SCHEMA), spark.createDataFrame([("a b", 1), ("c d", 0)], "text string, label int")
    assert docs.select(quality_score(quality_model(sample), F.col("text"))).count() == 0
    assert docs.select(toxicity_score(train(sample), F.col("text"))).collect() == []
