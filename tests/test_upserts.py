"""Merging into stored tables equals a full rebuild, and merging the same records again changes nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import assert_same_rows
from keyflow.operators.upsert import StoredTable
from keyflow.plans import balances, colors, enrichment, words
from keyflow.session import new_run_dir
from keyflow.sources.logs import PRODUCER_LOG_SCHEMA, TEXT_LOG_SCHEMA, read_log

CUTS = [dt.datetime(2026, 3, d, 7, 30, tzinfo=dt.timezone.utc) for d in (2, 20)]


def staged_merges(spark, merge, log, cut):
    store = StoredTable(spark, new_run_dir(spark, "upsert-test"))
    merge(store, log.filter(F.col("log_ts") < F.lit(cut)))
    once = merge(store, log).toPandas()
    again = merge(store, log).toPandas()
    assert_same_rows(again, once)
    return once


def test_merges_equal_full_rebuild(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    lines = read_log(spark, path, "word_lines")
    votes = read_log(spark, path, "color_votes")
    txns = read_log(spark, path, "bank_txns")
    profiles = read_log(spark, path, "profile_log")
    full_words = words.count_words(words.tokens_of(words.line_records(lines))).toPandas()
    full_colours = colors.colour_counts(colors.user_colours(colors.accepted_votes(colors.vote_records(votes)))).toPandas()
    full_balances = balances.balance_table(balances.accepted_transactions(txns)).toPandas()
    full_profiles = enrichment.snapshot(enrichment.profile_records(profiles)).toPandas()
    for cut in CUTS:
        assert_same_rows(staged_merges(spark, words.merge_word_counts, lines, cut), full_words)
        assert_same_rows(staged_merges(spark, colors.merge_votes, votes, cut), full_colours)
        assert_same_rows(staged_merges(spark, balances.merge_transactions, txns, cut), full_balances)
        assert_same_rows(staged_merges(spark, enrichment.merge_profiles, profiles, cut), full_profiles)


def test_a_merge_rewrites_only_buckets_with_changed_keys(spark, tmp_path):
    when = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

    def lines(rows):
        return spark.createDataFrame([(0, i, when, None, text) for i, text in rows], TEXT_LOG_SCHEMA)

    first = [(i, f"word{i} again") for i in range(200)]
    store = StoredTable(spark, str(tmp_path), buckets=16)
    words.merge_word_counts(store, lines(first))
    before = store._files(1)["table"]["buckets"]
    counts = {r.word: r["count"] for r in words.merge_word_counts(store, lines([*first, (200, "again word7")])).collect()}
    after = store._files(2)["table"]["buckets"]
    assert len(before) == 16 and len([b for b in after if after[b] != before[b]]) in (1, 2)
    assert counts == {"again": 201, **{f"word{i}": 2 if i == 7 else 1 for i in range(200)}}
    assert {r.word: r["count"] for r in words.merge_word_counts(store, lines(first)).collect()} == counts


def test_an_empty_log_makes_an_empty_stored_table(spark, tmp_path):
    empty = spark.createDataFrame([], PRODUCER_LOG_SCHEMA)
    store = StoredTable(spark, str(tmp_path))
    assert balances.merge_transactions(store, empty).count() == 0
    assert balances.merge_transactions(store, empty).count() == 0
