"""Spells below zero, followed live on the transaction stream.

A spell opens at the transaction that takes an account from zero or more to below zero,
and the account's next one that leaves it at zero or more closes it, often in a much later
micro-batch. Between micro-batches an account is one row: its balance and, while it is
overdrawn, where the spell began and how deep it went. Within one, running aggregates
split accounts that hold a large share of all transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyflow.operators.running import running_aggregates
from keyflow.plans.balances import decoded, typed_rows
from keyflow.session import new_run_dir, written_once
from keyflow.sources.logs import LOG_ORDER, RECORD_ID, read_table_stream
from keyflow.sources.sinks import BatchFolderSink, last_batch_rows
from keyflow.streaming.balances import without_resends
from keyflow.streaming.common import COMPACT_EVERY, log_stream, run_until_drained, start

_PLACE = "struct<log_ts: timestamp, log_partition: int, log_offset: long>"
_ACCOUNTS = f"key string, balance long, began {_PLACE}, lowest long"
_SPELLS = ("log_partition int, log_offset long, key string, opened_at timestamp, closed_at timestamp, lowest long, "
           "opens boolean, closes boolean")


def spell_changes(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """The spells that ``transactions`` open, deepen or close, given the ``accounts`` before them.

    ``key, began, lowest, closed_at, opens``: ``began`` is the log order of the opening transaction.
    """
    moved = running_aggregates(transactions, ["key"], LOG_ORDER, {"moved": ("sum", F.col("amount"))})
    balance = F.coalesce("balance", F.lit(0)) + F.col("moved")
    below = moved.join(accounts, "key", "left").select(
        "key", *LOG_ORDER, "began", "lowest", balance.alias("now"), (balance - F.col("amount")).alias("was")).filter(
        "now < 0 or was < 0")
    opening = F.when(F.col("was") >= 0, F.struct(*LOG_ORDER))
    spells = running_aggregates(below, ["key"], LOG_ORDER, {"opened": ("max", opening)})
    opens = F.col("opened").isNotNull()
    return spells.groupBy("key", F.coalesce("opened", "began").alias("began"), opens.alias("opens")).agg(
        F.min(F.when(F.col("now") < 0, F.col("now"))).alias("deepest"), F.max(F.when(F.col("now") >= 0, F.col("log_ts"))).alias("closed_at"),
        F.min("lowest").alias("before")).select(
        "key", "began", "closed_at", "opens", F.least("deepest", F.when(~F.col("opens"), F.col("before"))).alias("lowest"))


def _following(spark: SparkSession, source: str | DataFrame, out_dir: str, glob: str | None,
               max_files_per_trigger: int | None) -> tuple[DataStreamWriter, BatchFolderSink]:
    transactions = typed_rows(decoded(without_resends(log_stream(spark, source, "bank_txns", glob, max_files_per_trigger))))
    spells = BatchFolderSink(f"{out_dir}/spells", key=RECORD_ID, compact_every=COMPACT_EVERY)
    accounts = BatchFolderSink(f"{out_dir}/accounts", key=["key"], compact_every=COMPACT_EVERY)

    def follow(batch: DataFrame, batch_id: int) -> None:
        rows = written_once(batch.select("key", *LOG_ORDER, "amount"))
        known = accounts.read(rows.sparkSession, _ACCOUNTS).filter(F.col("batch") < batch_id)
        before = last_batch_rows(known, ["key"]).drop("batch").join(rows.select("key").distinct(), "key", "left_semi")
        changes = written_once(spell_changes(rows, before))
        spells.write(changes.select("began.log_partition", "began.log_offset", "key", F.col("began.log_ts").alias("opened_at"),
                                    "closed_at", "lowest", "opens", F.col("closed_at").isNotNull().alias("closes")), batch_id)
        totals = rows.groupBy("key").agg(F.sum("amount").alias("moved")).join(before.select("key", "balance"), "key", "left")
        still_open = changes.filter("closed_at is null").select("key", "began", "lowest")
        accounts.write(totals.join(still_open, "key", "left").select(
            "key", (F.coalesce("balance", F.lit(0)) + F.col("moved")).alias("balance"), "began", "lowest"), batch_id)

    return transactions.writeStream.foreachBatch(follow), spells


def overdraft_spells(spark: SparkSession, out_dir: str) -> DataFrame:
    """The spells published so far under ``out_dir``, one row each: ``closed_at`` is null while it lasts."""
    published = BatchFolderSink(f"{out_dir}/spells").read(spark, _SPELLS)
    return last_batch_rows(published, RECORD_ID).select("log_partition", "log_offset", "key", "opened_at", "closed_at", "lowest")


def start_overdraft_stream(spark: SparkSession, source: str | DataFrame, out_dir: str, glob: str | None = None,
                           max_files_per_trigger: int | None = None, every: str = "10 seconds") -> StreamingQuery:
    """Follow the transaction log in ``source`` until the returned query is stopped.

    A landing folder or any stream with the log's columns will do; micro-batches must follow
    the log order. ``out_dir/spells`` gets a row whenever a micro-batch opens, deepens or closes
    a spell; ``opens`` and ``closes`` are true in exactly one of a spell's rows. Starting again
    with the same ``out_dir`` goes on where the last run stopped, also after a crash.
    """
    return start(_following(spark, source, out_dir, glob, max_files_per_trigger)[0], out_dir, "overdrafts", every)


def run_overdraft_stream(spark: SparkSession, source: str | DataFrame, out_dir: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the log up to what has landed, then stop and return the spells."""
    run_until_drained(_following(spark, source, out_dir, glob, max_files_per_trigger)[0], out_dir, "overdrafts")
    return overdraft_spells(spark, out_dir)


def overdraft_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's spells below zero: when each began and ended, and how deep it went."""
    return run_overdraft_stream(spark, read_table_stream(spark, data_dir, "bank_txns"),
                                new_run_dir(spark, "overdraft_episodes_stream"))
