"""Approximate queries checked against exact answers computed by brute force."""

import os

from pyspark.sql import functions as F

from keyflow.operators.sketches import heavy_hitters
from keyflow.plans import balances, words


def test_heavy_hitters_guarantees_on_made_up_skew(spark):
    # Made-up skewed items: item i appears 1000 // (i + 1) times.
    rows = [(f"w{i}",) for i in range(300) for _ in range(1000 // (i + 1))]
    df = spark.createDataFrame(rows, "word string").repartition(5)
    n = len(rows)
    exact = {}
    for (w,) in rows:
        exact[w] = exact.get(w, 0) + 1
    got = {r.word: r.est_count for r in heavy_hitters(df, "word", support=0.01, error=0.005).collect()}
    for w, c in exact.items():
        if c >= 0.01 * n:
            assert w in got
        if w in got:
            assert c >= 0.005 * n
            assert c <= got[w] <= c + 0.005 * n


def test_word_sketches_on_tables(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    toks = words.tokens_of(words.line_records(words.read_log(spark, path, "word_lines")))
    exact = {r.word: r["count"] for r in words.count_words(toks).collect()}
    n = sum(exact.values())
    got = {r.word: r.est_count for r in words.word_heavy_hitters_approx(spark, path).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0005 * n and exact[w] <= est <= exact[w] + 0.0005 * n
    est = words.distinct_words_approx(spark, path).first()[0]
    assert abs(est - len(exact)) <= 0.02 * len(exact)


def test_balance_sketches_on_tables(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    acc = balances.accepted_transactions(balances.read_log(spark, path, "bank_txns"))
    amounts = sorted(r.amount for r in acc.select("amount").collect())
    n = len(amounts)
    for r in balances.transaction_amount_quantiles_approx(spark, path).collect():
        ranks = [i + 1 for i, a in enumerate(amounts) if a == r.amount]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= max(0.001 * n, 1)
    exact = {r.day: r.n for r in acc.groupBy(balances.utc_day(F.col("log_ts")).alias("day")).agg(
        F.count_distinct("key").alias("n")).collect()}
    got = {r.day: r.accounts for r in balances.distinct_active_accounts_approx(spark, path).collect()}
    assert got.keys() == exact.keys()
    for d, n_exact in exact.items():
        assert abs(got[d] - n_exact) <= 0.02 * n_exact
