"""Balances, re-send removal and decoding on the transaction stream.

Re-sends are removed by a stateful function keyed by producer and block of
sequence numbers: the first record of a send in log order passes and its sequence
number is remembered, so later re-sends are dropped in any later micro-batch. Records
without producer fields bypass it. Every send is remembered, as the balance
application's exactly-once guarantee requires, but as runs of numbers: the state grows
with the gaps in what was sent, not with the log. It lives in the checkpoint's state store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.transactions import balance_json
from keyflow.plans.balances import (LOG_COLUMNS, TYPED_COLUMNS, balance_aggregates, balance_rows, decoded, reject_rows,
                                    typed_rows)
from keyflow.session import new_run_dir
from keyflow.sources.logs import LOG_ORDER, read_table_stream
from keyflow.sources.sinks import BatchFolderSink
from keyflow.streaming.common import (COMPACT_EVERY, append_to_folder, drop_copies_stream, log_stream, run_until_drained,
                                      state_on_disk)
from keyflow.streaming.running import append_running

_LOG_SCHEMA = ("log_partition int, log_offset long, log_ts timestamp, key string, value string, producer_id long, "
               "producer_seq long")


# Sends are grouped by producer and a block of this many consecutive sequence numbers.
SEQ_BLOCK = 1 << 16


def in_runs(numbers: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which ``numbers`` lie in one of the ``runs``, ascending rows of a first and a last number."""
    at = np.searchsorted(runs[:, 0], numbers, side="right") - 1
    return (at >= 0) & (numbers <= runs[at, 1]) if len(runs) else np.zeros(len(numbers), bool)


def with_numbers(runs: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """``runs`` with further ``numbers``; runs that now touch are one."""
    both = np.concatenate([runs, np.column_stack([numbers, numbers])])
    both = both[both[:, 0].argsort()]
    apart = both[1:, 0] > both[:-1, 1] + 1
    return np.column_stack([both[np.append(True, apart), 0], both[np.append(apart, True), 1]])


def _first_sends(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Keep the first record, in log order, of each send of a block not seen before.

    A block's state is the runs of sequence numbers seen, so a run without gaps takes two numbers.
    """
    seen = np.array(state.get[0] if state.exists else [], np.int64).reshape(-1, 2)
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(LOG_ORDER)
    firsts = pdf.drop_duplicates("producer_seq", keep="first")
    new = firsts[~in_runs(firsts["producer_seq"].to_numpy(np.int64), seen)]
    if len(new):
        state.update((with_numbers(seen, new["producer_seq"].to_numpy(np.int64)).ravel().tolist(),))
    yield new[LOG_COLUMNS]


def without_resends(records: DataFrame) -> DataFrame:
    """A stream of landed records without copies and producer re-sends; the first record of every send stays.

    A copy of a record with producer fields is the same send again. Records without them
    can't be re-sends, and only their copies are removed.
    """
    has_id = F.col("producer_id").isNotNull() & F.col("producer_seq").isNotNull()
    block = F.floor(F.col("producer_seq") / F.lit(SEQ_BLOCK)).alias("__block")
    sends = records.filter(has_id).select(*LOG_COLUMNS, block).groupBy("producer_id", "__block")
    firsts = sends.applyInPandasWithState(_first_sends, _LOG_SCHEMA, "runs array<long>", "append", "NoTimeout")
    return firsts.unionByName(drop_copies_stream(records.filter(~has_id).select(*LOG_COLUMNS)))


def staged_without_resends(spark: SparkSession, source: str | DataFrame, out_dir: str, glob: str | None,
                           max_files: int | None) -> DataFrame:
    """Stage 1 of the balance streams: records without copies and re-sends, staged to
    ``out_dir/deduped`` (its own checkpoint) and returned as a stream of that folder.

    Spark runs one Python stateful function per query, and several downstream
    queries read the staged records, so re-send removal runs once.
    """
    deduped = without_resends(log_stream(spark, source, "bank_txns", glob, max_files))
    append_to_folder(deduped, f"{out_dir}/deduped", out_dir, "deduped")
    return spark.readStream.schema(_LOG_SCHEMA).parquet(f"{out_dir}/deduped")


def transaction_records(spark: SparkSession, source: str | DataFrame, glob: str | None, max_files: int | None) -> DataFrame:
    return drop_copies_stream(log_stream(spark, source, "bank_txns", glob, max_files))


def run_transaction_resend_dedup_stream(spark: SparkSession, source: str | DataFrame, out_dir: str, glob: str | None = None,
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The transaction log without copies and re-sends, appended to ``out_dir/records``."""
    records = without_resends(log_stream(spark, source, "bank_txns", glob, max_files_per_trigger))
    append_to_folder(records, f"{out_dir}/records", out_dir, "records")
    return spark.read.schema(_LOG_SCHEMA).parquet(f"{out_dir}/records")


def transaction_resend_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_transaction_resend_dedup_stream(spark, read_table_stream(spark, data_dir, "bank_txns"),
                                               new_run_dir(spark, "transaction_resend_dedup_stream"))


def run_transaction_decode_stream(spark: SparkSession, source: str | DataFrame, out_dir: str, glob: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed rows appended to ``out_dir/decoded/outcome=accepted``, rejects with reasons to ``outcome=rejected`` beside it.

    Each record is decoded once. Read ``out_dir/decoded`` and filter by ``outcome``, so that
    half-written files of a stopped run stay hidden.
    """
    dec = decoded(transaction_records(spark, source, glob, max_files_per_trigger))
    rejected = F.col("reason").isNotNull()
    rows = dec.withColumns({"value": F.when(rejected, F.col("value")),
                            "outcome": F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted"))})
    with state_on_disk(spark):
        append_to_folder(rows, f"{out_dir}/decoded", out_dir, "decoded", split_by="outcome")
    stored = spark.read.schema(rows.schema).parquet(f"{out_dir}/decoded")
    return stored.filter("outcome = 'accepted'").select(*TYPED_COLUMNS)


def transaction_decode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_transaction_decode_stream(spark, read_table_stream(spark, data_dir, "bank_txns"),
                                         new_run_dir(spark, "transaction_decode_stream"))


def run_account_balance_stream(spark: SparkSession, source: str | DataFrame, out_dir: str, glob: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep balances current with exactly-once output; return the current balance table.

    Rejects go to ``out_dir/rejects``. Per-account count, sum and latest time are a
    streaming aggregate in update mode. Each micro-batch's updates go to their own
    attempt folder under ``out_dir/updates`` and are committed after the write, so a
    replayed batch never shows twice and readers see committed batches only.
    """
    dec = decoded(staged_without_resends(spark, source, out_dir, glob, max_files_per_trigger))
    append_to_folder(reject_rows(dec), f"{out_dir}/rejects", out_dir, "rejects")
    state = typed_rows(dec).groupBy("key").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("balance"), F.max("event_time").alias("max_time"))
    sink = BatchFolderSink(f"{out_dir}/updates", key=["key"], compact_every=COMPACT_EVERY)
    run_until_drained(state.writeStream.outputMode("update").foreachBatch(sink.write), out_dir, "balances")
    return current_balances(sink.read(spark, "key string, count long, balance long, max_time timestamp"))


def current_balances(updates: DataFrame) -> DataFrame:
    """The balance table from the committed updates: each key's last update."""
    last = updates.groupBy("key").agg(F.max_by(F.struct("count", "balance", "max_time"), "batch").alias("s"))
    latest = last.select("key", "s.count", "s.balance", "s.max_time")
    rows = latest.select("key", F.col("count"), F.col("balance"), F.col("max_time"))
    return rows.select("key", balance_json(F.col("count"), F.col("balance"),
                                           F.greatest(F.unix_millis("max_time"), F.lit(0))).alias("value"))


def account_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_account_balance_stream(spark, read_table_stream(spark, data_dir, "bank_txns"),
                                      new_run_dir(spark, "account_balance_stream"))


def run_account_balance_changelog_stream(spark: SparkSession, source: str | DataFrame, out_dir: str, glob: str | None = None,
                                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The balance after every accepted transaction, appended once each to ``out_dir/changelog``.

    Two stages linked by a folder: re-send removal (``staged_without_resends``) and
    the running balances, which read the staged records as a stream.
    """
    staged = staged_without_resends(spark, source, out_dir, glob, max_files_per_trigger)
    return append_running(
        typed_rows(decoded(staged)).select(*LOG_ORDER, "key", "amount", "event_time"), out_dir, "key", LOG_ORDER,
        balance_aggregates(), balance_rows, "log_partition int, log_offset long, key string, value string")


def account_balance_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_account_balance_changelog_stream(spark, read_table_stream(spark, data_dir, "bank_txns"),
                                                new_run_dir(spark, "account_balance_changelog_stream"))
