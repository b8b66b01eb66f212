"""The physical plans have the shape the jobs are designed for."""

import contextlib
import io
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows
from keyflow.operators.running import running_aggregates
from keyflow.plans import balances, colors, enrichment, words
from keyflow.sources.logs import read_log

PYTHON_NODES = ["ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


JVM_ONLY = [words.line_tokens_table, words.word_count_changelog, words.top_words, words.distinct_words_approx,
            colors.vote_rejects, colors.favourite_color_changelog, colors.favourite_color_daily,
            balances.account_balance_changelog, balances.overdrawn_accounts, balances.late_transactions,
            balances.transaction_rejects, balances.resend_report, balances.distinct_active_accounts_approx,
            enrichment.purchase_enrichment_as_of, enrichment.profile_versions]


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_batch_jobs_run_without_python(spark, small, query):
    text = plan_text(query(spark, small))
    assert not [n for n in PYTHON_NODES if n in text]


def test_point_in_time_filter_reaches_scan(spark, small):
    for query in (balances.account_balance_as_of, colors.favourite_color_as_of, enrichment.user_profile_as_of):
        text = plan_text(query(spark, small))
        assert "PushedFilters: [IsNotNull(log_ts), LessThanOrEqual(log_ts," in text


def test_a_hot_key_spans_partitions_in_running_aggregates(spark):
    # Nearly all rows belong to one account and fall within the same second.
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 50 == 0, F.col("id").cast("string")).otherwise("hot").alias("key"), "id", F.lit(1).alias("amount"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    try:
        spark.conf.set(coalesce, "false")
        out = running_aggregates(rows, keys=["key"], order=["id"], aggregates={"total": ("sum", F.col("amount"))})
        hot = out.withColumn("task", F.spark_partition_id()).filter("key = 'hot'").toPandas().sort_values("id")
    finally:
        spark.conf.unset(coalesce)
    assert list(hot.total) == list(range(1, len(hot) + 1))
    assert hot.groupby("task").size().max() < 0.8 * len(hot)
    windows = [line for line in plan_text(out).splitlines() if "windowspecdefinition(key" in line]
    assert windows and all("__stretch" in line for line in windows)


def test_running_aggregates_compute_their_input_once_and_shuffle_it_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = spark.range(2_000).select((F.col("id") % 500).alias("key"), "id").mapInPandas(counted, "key long, id long")
    out = running_aggregates(rows, keys=["key"], order=["id"], aggregates={"last": ("max", F.col("id"))}, include_current=False)
    assert out.filter("last = id - 500").count() == 1_500
    assert computed.value == 2_000
    assert plan_text(out).count("- Exchange (") == 1


@pytest.mark.parametrize("in_ranges", [False, True])
@pytest.mark.parametrize("reverse", [False, True])
def test_running_aggregates_equal_a_plain_window(spark, reverse, in_ranges):
    # Two hot keys, one of them null, many small ones, and rows without a place in time.
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, (F.col("id") % 40).cast("string"))
    rows = spark.range(3_000).select(key.alias("key"), F.when(F.col("id") % 7 > 0, F.timestamp_seconds(F.col("id") % 90)).alias("at"), "id",
                                     F.when(F.col("id") % 5 > 0, F.col("id") % 11).alias("amount"))
    kinds = {"n": ("count", F.count), "total": ("sum", F.sum), "low": ("min", F.min), "high": ("max", F.max)}
    out = running_aggregates(rows, ["key"], ["at", "id"], {name: (kind, F.col("amount")) for name, (kind, _) in kinds.items()},
                             reverse=reverse, in_ranges=in_ranges)
    order = [F.desc(c) if reverse else F.asc(c) for c in ("at", "id")]
    upto = Window.partitionBy("key").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = rows.select("key", "at", "id", "amount", *[f("amount").over(upto).alias(name) for name, (_, f) in kinds.items()])
    assert_same_rows(out.toPandas(), plain.withColumn("total", F.coalesce("total", F.lit(0))).toPandas())
    assert running_aggregates(rows.limit(0), ["key"], ["at", "id"], {"n": ("count", F.lit(1))}, in_ranges=in_ranges).count() == 0


def test_running_aggregates_in_the_order_of_texts(spark):
    rows = spark.createDataFrame([("a", "10"), ("a", "9"), ("a", "blue"), ("b", "1")], "key string, name string")
    out = running_aggregates(rows, ["key"], ["name"], {"n": ("count", F.lit(1))})
    assert sorted(map(tuple, out.collect())) == [("a", "10", 1), ("a", "9", 2), ("a", "blue", 3), ("b", "1", 1)]


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(words.top_words(spark, small))
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and all("key:" not in line for line in schema)


def joined_purchases(spark, folder):
    profiles = enrichment.snapshot(enrichment.profile_changes(read_log(spark, folder, "profile_log")))
    return enrichment.snapshot_join(enrichment.purchases(read_log(spark, folder, "purchase_log")), profiles, "left")


def test_snapshot_join_runs_without_python(spark, small):
    text = plan_text(joined_purchases(spark, small))
    assert not [n for n in PYTHON_NODES if n in text]


def test_snapshot_join_broadcasts_only_under_the_size_threshold(spark, small):
    text = plan_text(joined_purchases(spark, small))
    assert "BroadcastHashJoin" in text
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        big = plan_text(joined_purchases(spark, small))
        assert "BroadcastHashJoin" not in big and "SortMergeJoin" in big
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
