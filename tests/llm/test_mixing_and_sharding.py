"""The mixture meets its targets, shards are even and mixed, and the steps of corpus preparation fit together."""

import os
import warnings
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpora import SCHEMA, frame, ids, odd_rows
from pyspark.sql import functions as F

import corpus_pipeline
from keyflow.llm.mixing import TARGETS, document_mixture, fit_rates, mixed_documents, mixture_rates
from keyflow.llm.sharding import interleaved_shards


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_expected_tokens_meet_the_targets(spark, small):
    rows = document_mixture(spark, small).toPandas()
    weight = rows.tokens * rows.rate
    shares = [sum(w * s[k] for w, s in zip(weight, rows.shares)) / weight.sum() for k in range(len(TARGETS))]
    assert shares == pytest.approx([TARGETS[name] for name in sorted(TARGETS)], abs=0.01)
    assert rows.rate.between(0, 1).all() and rows.rate.max() == pytest.approx(1)
    assert len(rows) == spark.read.parquet(f"{small}/documents.parquet").count()


def test_targets_that_no_rates_meet_raise_a_warning_with_what_was_reached(spark):
    rows = [(10, [0.6, 0.4])] * 30 + [(10, [0.1, 0.9])] * 30
    known = spark.createDataFrame(rows, "tokens long, shares array<double>")
    with pytest.warns(UserWarning, match=r"\[0.95, 0.05\].*reach \[0\.[56]"):
        fit_rates(known, np.array([0.95, 0.05]))
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        assert fit_rates(known, np.array([0.5, 0.5]))


def test_mixture_keeps_columns_that_share_its_names(spark, small):
    docs = frame(spark, {i: f"Plain sentence number {i}, with a few words." for i in range(50)}, clash=("tokens", "shares", "rate"))
    mixed = mixed_documents(spark, docs, small)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.select("tokens", "shares", "rate").collect()} == {("own tokens", "own shares", "own rate")}


def test_without_examples_every_rate_is_one(spark):
    docs, none = frame(spark, {1: "some text"}), spark.createDataFrame([], "text string, label string")
    assert {r.rate for r in mixture_rates(docs, none, TARGETS).collect()} == {1.0}
    assert mixture_rates(spark.createDataFrame([], SCHEMA), none, TARGETS).count() == 0


def test_shards_are_even_gapless_and_mixed(spark):
    # One source holds a third of the rows.
    rows = [(i, f"text {i}", None, "hot" if i % 3 == 0 else f"s{i % 7}", 1) for i in range(3000)]
    docs = spark.createDataFrame(rows + odd_rows(), SCHEMA).withColumn("shard", F.lit("own shard"))
    got = interleaved_shards(docs, 8).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows + odd_rows())
    slots, sources = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        sources[r.shard, r.source] += 1
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source in {r.source for r in got}:
        counts = [sources[shard, source] for shard in range(8)]
        assert max(counts) - min(counts) <= 2
    assert {(r.doc_id, r.text, r.shard, r.slot) for r in got if r.doc_id and r.doc_id < 3000} == {
        (r.doc_id, r.text, r.shard, r.slot) for r in interleaved_shards(docs.repartition(7), 8).collect()
        if r.doc_id and r.doc_id < 3000}


def test_few_or_no_rows_to_shard(spark):
    assert interleaved_shards(spark.createDataFrame([], SCHEMA), 40).count() == 0
    few = interleaved_shards(frame(spark, {1: "a", 2: "b"}, odd=False), 40).collect()
    assert [r.slot for r in few] == [0, 0] and len({r.shard for r in few}) == 2


def test_every_step_keeps_columns_and_takes_odd_rows(spark, small):
    texts = {i: f"The {i}th report says that sales of item {i * 7} rose in week {i % 52}." for i in range(100)}
    docs = frame(spark, texts, clash=("label", "rate", "shared"))
    for name, step in corpus_pipeline.STAGES[:-1]:
        kept = step(spark, docs, small)
        assert kept.columns == docs.columns, name
        assert set(ids(kept)) <= set(ids(docs)), name
        assert step(spark, docs.limit(0), small).count() == 0, name


def test_prepared_corpus(spark, small):
    out = corpus_pipeline.run(spark, small)
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert out.select("doc_id").distinct().count() == out.count() > docs.count() / 2
    toxic = labels.filter("toxic = 1")
    assert out.join(toxic, "doc_id", "left_semi").count() < 0.25 * toxic.count()
