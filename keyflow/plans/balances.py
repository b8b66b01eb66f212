"""Account balances from a money-transaction log.

A transaction is accepted when its record is not a landed copy or a producer
re-send, has a key and a value, and decodes (``keyflow.functions.transactions``).
Per account the balance job keeps ``count`` (+1 per transaction), ``balance`` (+
amount) and ``time`` (the greatest event time, never before the epoch). All three
are order-independent, so the final table is a plain hash aggregate that combines
map-side: an account holding a large share of the log is reduced in every task.
Order-dependent outputs (the changelog, overdraft and lateness reports) use the
hot-key-safe running aggregates of ``keyflow.operators.running``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyflow.functions.binary import utf8_bytes
from keyflow.functions.time import utc_day
from keyflow.functions.transactions import balance_json, clamp_to_epoch_millis, decode_transactions
from keyflow.operators.dedup import drop_resends
from keyflow.operators.fold import fold_by_key
from keyflow.operators.latest import latest_per_key
from keyflow.operators.sketches import distinct_estimate
from keyflow.operators.running import running_aggregates
from keyflow.operators.upsert import Change, StoredTable
from keyflow.plans.words import top_n
from keyflow.session import new_run_dir, written_once
from keyflow.sources.logs import LOG_ORDER, drop_copies, read_log, records_after, stop_at_rejects
from keyflow.sources.sinks import write_split, write_table

TYPED_COLUMNS = ["log_partition", "log_offset", "log_ts", "key", "amount", "event_time", "producer_id",
                 "producer_seq"]
LOG_COLUMNS = ["log_partition", "log_offset", "log_ts", "key", "value", "producer_id", "producer_seq"]

# Send numbers of a sender that are remembered in one bucket.
SENDS_TOGETHER = 65_536

# Point in time used by the registered point-in-time queries.
DEFAULT_AS_OF = _dt.datetime(2026, 3, 15, 0, 0, 0, tzinfo=_dt.timezone.utc)


def decoded(records: DataFrame, strict: bool = False) -> DataFrame:
    """Records with a key and a value, with ``reason``, ``amount`` and ``event_time`` decoded.

    ``strict=True`` fails the job on the first bad record, for pipelines that must
    stop on bad input instead of leaving it for the quarantine table.
    """
    present = records.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    out = decode_transactions(present)
    if strict:
        out = out.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(F.concat(
            F.lit("bad transaction record ("), F.col("reason"), F.lit(") at partition "),
            F.col("log_partition").cast("string"), F.lit(" offset "), F.col("log_offset").cast("string")))))
    return out


def typed_rows(decoded_records: DataFrame) -> DataFrame:
    return decoded_records.filter(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def reject_rows(decoded_records: DataFrame) -> DataFrame:
    return decoded_records.filter(F.col("reason").isNotNull()).select(
        "log_partition", "log_offset", "key", "value", "reason")


def decoded_log(log: DataFrame) -> DataFrame:
    """Every log row decoded where it stands, before any shuffle, then narrowed.

    Decoding is a pure function of the row, so it gives the same answer before or
    after copy and re-send removal; doing it first lets those shuffles carry typed
    fields instead of the JSON text, which is most of a row. The text is kept only
    for rows that will be quarantined. ``__present`` marks rows with a key and a
    value (the others are skipped after de-duplication, as the log order requires).
    """
    present = F.col("key").isNotNull() & F.col("value").isNotNull()
    dec = decode_transactions(log.withColumn("__present", present))
    return dec.withColumn("value", F.when(F.col("reason").isNotNull() & F.col("__present"), F.col("value")))


def present_rows(decoded_rows: DataFrame) -> DataFrame:
    return decoded_rows.filter(F.col("__present")).drop("__present")


def accepted_transactions(log: DataFrame) -> DataFrame:
    """Typed accepted transactions: copies and re-sends dropped, bad records left out."""
    return typed_rows(present_rows(drop_resends(decoded_log(log))))


def balances(accepted: DataFrame) -> DataFrame:
    """``key, count, balance, time_ms`` per account."""
    return accepted.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("balance"),
        F.max("event_time").alias("__max_time")).select(
        "key", "count", "balance", clamp_to_epoch_millis(F.col("__max_time")).alias("time_ms"))


def balance_table(accepted: DataFrame) -> DataFrame:
    """``key, value`` with the JSON balance, as the balance topic's final table."""
    b = balances(accepted)
    return b.select("key", balance_json(F.col("count"), F.col("balance"), F.col("time_ms")).alias("value"))


def stopping_transactions(log: DataFrame) -> DataFrame:
    """The position of every transaction record that fails decoding, and the first failing check."""
    return decoded(log).filter(F.col("reason").isNotNull()).select("log_partition", "log_offset", "log_ts", "reason")


def run_account_balance(log: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """The balance job: rejects with reasons to ``out_dir/rejects``, balances to ``out_dir/balances``.

    With ``strict`` the job fails at a record that would be quarantined, naming its position and the reason.
    """
    dec = present_rows(drop_resends(decoded_log(log)))
    dec = written_once(stop_at_rejects(dec) if strict else dec)
    write_table(reject_rows(dec), f"{out_dir}/rejects")
    table = write_table(balance_table(typed_rows(dec)), f"{out_dir}/balances")
    return table


def account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account count, balance and latest time as JSON text."""
    return run_account_balance(read_log(spark, data_dir, "bank_txns"), new_run_dir(spark, "account_balance"))


def account_balance_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance table as binary key/value records (UTF-8 key, UTF-8 JSON value)."""
    table = balance_table(accepted_transactions(read_log(spark, data_dir, "bank_txns")))
    return table.select(utf8_bytes(F.col("key")).alias("key"), utf8_bytes(F.col("value")).alias("value"))


def account_balance_as_of(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each account's count, balance and time from the records appended at or before ``as_of``."""
    log = read_log(spark, data_dir, "bank_txns").filter(F.col("log_ts") <= F.lit(as_of))
    b = balances(accepted_transactions(log))
    return b.select("key", "count", "balance", F.timestamp_millis("time_ms").alias("time"))


def balance_aggregates() -> dict[str, tuple[str, Column]]:
    """What an account's balance is made of, as running aggregates of its transactions."""
    return {"count": ("count", F.lit(1)), "balance": ("sum", F.col("amount")), "max_time": ("max", F.col("event_time"))}


def balance_rows(running: DataFrame) -> DataFrame:
    """Changelog rows from transactions with their account's running count, balance and latest time."""
    return running.select("log_partition", "log_offset", "key", balance_json(
        F.col("count"), F.col("balance"), clamp_to_epoch_millis(F.col("max_time"))).alias("value"))


def balance_changelog(accepted: DataFrame) -> DataFrame:
    """The balance after every accepted transaction, per account in log order."""
    return balance_rows(running_aggregates(accepted.select(*LOG_ORDER, "key", "amount", "event_time"), keys=["key"],
                                           order=LOG_ORDER, aggregates=balance_aggregates()))


def account_balance_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's JSON balance after every transaction."""
    return balance_changelog(accepted_transactions(read_log(spark, data_dir, "bank_txns")))


def daily_balances(accepted: DataFrame) -> DataFrame:
    """End-of-day running count, balance and time per account, on days it transacted.

    The per-day totals are one row per (account, day), so the running window over
    days holds at most one row per day for even the busiest account.
    """
    per_day = accepted.groupBy("key", utc_day(F.col("log_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"), F.max("event_time").alias("m"))
    upto = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "day", "key", F.sum("n").over(upto).alias("count"), F.sum("s").over(upto).alias("balance"),
        F.timestamp_millis(clamp_to_epoch_millis(F.max("m").over(upto))).alias("time"))


def account_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statement: each account's running totals at the end of each day it transacted."""
    return daily_balances(accepted_transactions(read_log(spark, data_dir, "bank_txns")))


def average_balances(accepted: DataFrame, last_day: Column) -> DataFrame:
    """Mean closing balance per account and calendar month, from the account's first day to ``last_day``.

    A closing balance holds until the account's next day with a transaction, so only such days
    are rows; a balance that holds over several months is counted in each.
    """
    per_day = accepted.groupBy("key", utc_day(F.col("log_ts")).alias("day")).agg(F.sum("amount").alias("s"))
    days = Window.partitionBy("key").orderBy("day")
    held = per_day.select(
        "key", "day", F.sum("s").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("balance"),
        F.date_sub(F.lead("day").over(days), 1).alias("until")).withColumn("until", F.coalesce("until", last_day))
    by_month = held.withColumn("month", F.explode(F.sequence(
        F.trunc("day", "month"), F.trunc("until", "month"), F.expr("interval 1 month")))).withColumn(
        "days", F.datediff(F.least("until", F.last_day("month")), F.greatest("day", "month")) + 1)
    total = F.sum(F.col("balance").cast("decimal(20,0)") * F.col("days").cast("decimal(5,0)"))
    return by_month.groupBy("key", "month").agg(
        F.sum("days").alias("days"), (total.cast("double") / F.sum("days")).alias("average_balance"))


def account_average_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily closing balance of every account per month, the basis for interest and fees."""
    log = read_log(spark, data_dir, "bank_txns")
    return average_balances(accepted_transactions(log), log.agg(F.max(utc_day(F.col("log_ts")))).scalar())


def daily_close(accepted: DataFrame) -> DataFrame:
    """Each account's last balance update of every day it transacted, with the record that made it.

    Only one row per account and day takes part in the running totals.
    """
    last = F.max(F.struct(*LOG_ORDER)).alias("last")
    closes = accepted.groupBy("key", utc_day(F.col("log_ts")).alias("day")).agg(
        last, F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"), F.max("event_time").alias("m"))
    upto = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return closes.select("day", "key", "last.log_partition", "last.log_offset", balance_json(
        F.sum("n").over(upto), F.sum("s").over(upto), clamp_to_epoch_millis(F.max("m").over(upto))).alias("value"))


def account_balance_changelog_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance changelog compacted to each account's last update per day."""
    return daily_close(accepted_transactions(read_log(spark, data_dir, "bank_txns")))


def delivery_impact(log: DataFrame) -> DataFrame:
    """Accounts that a job without copy and re-send removal gets wrong: the right figures, its own, and the excess."""
    raw = typed_rows(decoded(log)).groupBy("key").agg(
        F.count(F.lit(1)).alias("raw_count"), F.sum("amount").alias("raw_balance"))
    exact = balances(accepted_transactions(log)).select("key", "count", "balance")
    both = raw.join(exact, "key", "left").fillna(0, ["count", "balance"])
    return both.filter("raw_count <> count").select(
        "key", "count", "balance", "raw_count", "raw_balance", (F.col("raw_balance") - F.col("balance")).alias("excess"))


def duplicate_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose balance would be wrong without exactly-once handling, and by how much."""
    return delivery_impact(read_log(spark, data_dir, "bank_txns"))


def latest_transaction_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's last accepted transaction in log order."""
    acc = accepted_transactions(read_log(spark, data_dir, "bank_txns"))
    return latest_per_key(acc, ["key"], ["log_partition", "log_offset", "log_ts", "amount", "event_time"])


def overdrawn(accepted: DataFrame) -> DataFrame:
    """Accounts whose running balance ever went negative: when first, the balance then, and the lowest."""
    running = running_aggregates(
        accepted.select(*LOG_ORDER, "key", "amount"), keys=["key"], order=LOG_ORDER,
        aggregates={"running": ("sum", F.col("amount"))})
    first = F.min(F.struct(*[F.col(c) for c in LOG_ORDER], F.col("running")))
    agg = running.filter("running < 0").groupBy("key").agg(first.alias("__first"), F.min("running").alias("min_balance"))
    return agg.select(
        "key", F.col("__first.log_ts").alias("first_log_ts"), F.col("__first.running").alias("balance_after"),
        "min_balance")


def overdrawn_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that ever went below zero."""
    return overdrawn(accepted_transactions(read_log(spark, data_dir, "bank_txns")))


def late(accepted: DataFrame) -> DataFrame:
    """Transactions whose event time is before the greatest event time of earlier ones of the account."""
    running = running_aggregates(
        accepted.select(*LOG_ORDER, "key", "event_time"), keys=["key"], order=LOG_ORDER,
        aggregates={"prior_max": ("max", F.col("event_time"))}, include_current=False)
    return running.filter(F.col("event_time") < F.col("prior_max")).select(
        "log_partition", "log_offset", "key", "event_time", "prior_max",
        (F.unix_millis("prior_max") - F.unix_millis("event_time")).alias("lag_ms"))


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that arrived after a later-dated one of the same account."""
    return late(accepted_transactions(read_log(spark, data_dir, "bank_txns")))


def run_transaction_decode(log: DataFrame, out_dir: str) -> DataFrame:
    """Decode job: every record is written once to ``out_dir/records``, typed rows apart from rejects with reasons."""
    dec = present_rows(drop_copies(decoded_log(log)))
    accepted, _ = write_split(dec, f"{out_dir}/records", F.col("reason").isNotNull())
    return accepted.select(*TYPED_COLUMNS)


def transaction_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction records as typed rows (re-sends kept)."""
    return run_transaction_decode(read_log(spark, data_dir, "bank_txns"), new_run_dir(spark, "transaction_decode"))


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction records that fail decoding, with the first failing check."""
    rows = decoded_log(read_log(spark, data_dir, "bank_txns"))
    # Only quarantined rows are de-duplicated, so the shuffle carries a small fraction of the log.
    return reject_rows(present_rows(drop_copies(rows.filter(F.col("reason").isNotNull() & F.col("__present")))))


def transaction_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction log without landed copies and producer re-sends."""
    return drop_resends(read_log(spark, data_dir, "bank_txns")).select(*LOG_COLUMNS)


def log_copy_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log record of the transaction log."""
    return drop_copies(read_log(spark, data_dir, "bank_txns")).select(*LOG_COLUMNS)


def top_accounts_by_balance(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The accounts with the highest balance."""
    b = balances(accepted_transactions(read_log(spark, data_dir, "bank_txns")))
    return top_n(b, n, "balance", "key")


def amount_quantiles(accepted: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of accepted amounts (rank error at most N/accuracy)."""
    est = accepted.agg(F.percentile_approx("amount", list(quantiles), accuracy).alias("a"))
    return est.select(F.posexplode("a").alias("i", "amount")).select(
        F.element_at(F.array(*[F.lit(q) for q in quantiles]), F.col("i") + 1).alias("q"),
        F.col("amount").cast("long").alias("amount"))


def transaction_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of accepted amounts."""
    return amount_quantiles(accepted_transactions(read_log(spark, data_dir, "bank_txns")))


def account_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and event-time UTC day: transaction count and total."""
    acc = accepted_transactions(read_log(spark, data_dir, "bank_txns"))
    return acc.groupBy("key", utc_day(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("total"))


def resend_counts(log: DataFrame) -> DataFrame:
    """Per producer: distinct records, re-sends among them, greatest sequence number.

    Sends are grouped by ``(producer_id, producer_seq)``; a send's records are its
    distinct offsets (a handful), so ``collect_set`` stays tiny and combines
    map-side. Records without a sequence number are counted by record id apart.
    """
    with_seq = log.filter(F.col("producer_id").isNotNull() & F.col("producer_seq").isNotNull())
    sends = with_seq.groupBy("producer_id", "producer_seq").agg(
        F.size(F.collect_set(F.struct("log_partition", "log_offset"))).alias("n"))
    per_send = sends.groupBy("producer_id").agg(
        F.sum("n").alias("records"), F.sum(F.col("n") - 1).alias("resends"), F.max("producer_seq").alias("max_seq"))
    no_seq = drop_copies(log.filter(F.col("producer_id").isNotNull() & F.col("producer_seq").isNull()),
                         ["producer_id"]).groupBy("producer_id").agg(F.count(F.lit(1)).alias("records"))
    both = per_send.join(no_seq.withColumnRenamed("records", "other"), on="producer_id", how="full")
    return both.select(
        "producer_id", (F.coalesce("records", F.lit(0)) + F.coalesce("other", F.lit(0))).cast("long").alias("records"),
        F.coalesce("resends", F.lit(0)).cast("long").alias("resends"), F.col("max_seq").cast("long").alias("max_seq"))


def resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: records sent and how many were re-sends."""
    return resend_counts(read_log(spark, data_dir, "bank_txns"))


def distinct_active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct transacting accounts per UTC day of append time (HLL sketch, about 0.4% error)."""
    acc = accepted_transactions(read_log(spark, data_dir, "bank_txns"))
    return acc.groupBy(utc_day(F.col("log_ts")).alias("day")).agg(distinct_estimate("key").alias("accounts"))


def read_increment(log: DataFrame, start_offsets: dict[int, int], out_dir: str | None = None) -> DataFrame:
    """Records at or after each partition's start offset, once each.

    With ``out_dir`` the next run's start offsets (one past the highest offset read
    per partition) are written to ``out_dir/next_offsets``; a partition without new
    records keeps the offset it was given.
    """
    rows = drop_copies(records_after(log, start_offsets)).select(*LOG_COLUMNS)
    if out_dir is None:
        return rows
    table = write_table(rows, f"{out_dir}/records")
    read = table.groupBy("log_partition").agg((F.max("log_offset") + 1).alias("next_offset"))
    given = log.sparkSession.createDataFrame(list(start_offsets.items()), "log_partition int, next_offset long")
    write_table(read.union(given).groupBy("log_partition").agg(F.max("next_offset").alias("next_offset")),
                f"{out_dir}/next_offsets")
    return table


def middle_offsets(log: DataFrame) -> dict[int, int]:
    """The midpoint of each partition's offset range (one small row per log partition)."""
    mids = log.groupBy("log_partition").agg(
        F.floor((F.min("log_offset") + F.max("log_offset")) / 2).cast("long").alias("mid")).collect()
    return {int(r["log_partition"]): int(r["mid"]) for r in mids}


def transaction_increment_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume reading the transaction log from committed positions (here: each partition's midpoint)."""
    log = read_log(spark, data_dir, "bank_txns")
    return read_increment(log, middle_offsets(log), new_run_dir(spark, "transaction_increment_read"))


def log_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: records, rows, copies, offset range and time range."""
    log = read_log(spark, data_dir, "bank_txns")
    agg = log.groupBy("log_partition").agg(
        F.count_distinct("log_offset").alias("records"), F.count(F.lit(1)).alias("rows"),
        F.min("log_offset").alias("min_offset"), F.max("log_offset").alias("max_offset"),
        F.min("log_ts").alias("first_ts"), F.max("log_ts").alias("last_ts"))
    return agg.select("log_partition", "records", "rows", (F.col("rows") - F.col("records")).alias("copies"),
                      "min_offset", "max_offset", "first_ts", "last_ts")


BALANCE_STATE = StructType([StructField("count", LongType()), StructField("balance", LongType()),
                            StructField("time_ms", LongType())])


def balance_initial() -> dict:
    return {"count": 0, "balance": 0, "time_ms": 0}


def balance_step(state: dict, row: dict) -> dict:
    """One transaction applied to a balance: +1, + amount, later of the two times."""
    return {"count": state["count"] + 1, "balance": state["balance"] + int(row["amount"]),
            "time_ms": max(state["time_ms"], int(row["event_ms"]))}


def balance_merge(earlier: dict, later: dict) -> dict:
    """The balance over two stretches of an account's transactions."""
    return {"count": earlier["count"] + later["count"], "balance": earlier["balance"] + later["balance"],
            "time_ms": max(earlier["time_ms"], later["time_ms"])}


def account_balance_custom_fold(spark: SparkSession, data_dir: str, emit_every: bool = False) -> DataFrame:
    """The balance computed by the general ordered fold with the balance step function.

    ``fold_by_key`` takes any initial value and step; this query runs it with the
    balance step so its result can be checked against the aggregate form.
    """
    acc = accepted_transactions(read_log(spark, data_dir, "bank_txns")).select(
        "key", *LOG_ORDER, "amount", F.unix_millis("event_time").alias("event_ms"))
    folded = fold_by_key(acc, "key", LOG_ORDER, balance_initial, balance_step, BALANCE_STATE,
                         emit_every=emit_every, carry=["log_partition", "log_offset"] if emit_every else (),
                         merge=None if emit_every else balance_merge)
    return folded.withColumn("time", F.timestamp_millis("time_ms")).drop("time_ms")


_DECODE_SQL = """
WITH rec AS (SELECT DISTINCT * FROM bank_txns),
dd AS (
  SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT', false) AS is_obj FROM rec
  WHERE key IS NOT NULL AND value IS NOT NULL),
d1 AS (
  SELECT *,
         CASE WHEN is_obj THEN json_type(value, '$.amount') END AS atype,
         CASE WHEN is_obj THEN value ->> '$.amount' END AS atext,
         CASE WHEN is_obj AND json_type(value, '$.time') = 'VARCHAR' THEN value ->> '$.time' END AS t
  FROM dd),
d2 AS (
  SELECT *,
         CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?Z')
              THEN timezone('UTC', try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S')
                   + to_milliseconds(CAST(rpad(coalesce(regexp_extract(t, '\\.([0-9]+)Z', 1), ''), 3, '0') AS INT)))
         END AS et
  FROM d1),
dec AS (
  SELECT *,
         CASE WHEN NOT is_obj THEN 'bad_json' WHEN atype IS NULL THEN 'missing_amount'
              WHEN et IS NULL THEN 'bad_time' END AS reason,
         CASE WHEN atype IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(trunc(CAST(atext AS DOUBLE)) AS BIGINT)
              WHEN atype = 'VARCHAR' THEN coalesce(CAST(trunc(try_cast(trim(atext) AS DOUBLE)) AS BIGINT), 0)
              WHEN atype = 'BOOLEAN' THEN CASE WHEN atext = 'true' THEN 1 ELSE 0 END
              ELSE 0 END AS amount
  FROM d2)
"""
_ACCEPTED_SQL = _DECODE_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY producer_id, producer_seq
                               ORDER BY log_ts, log_partition, log_offset) AS rn
  FROM dec),
acc AS (
  SELECT log_partition, log_offset, log_ts, key, amount, et AS event_time, producer_id, producer_seq FROM ranked
  WHERE reason IS NULL AND (producer_id IS NULL OR producer_seq IS NULL OR rn = 1))
"""
_ISO_SQL = """
strftime(timezone('UTC', make_timestamp(greatest(0, {ms}) * 1000)), '%Y-%m-%dT%H:%M:%S')
  || CASE WHEN greatest(0, {ms}) % 1000 = 0 THEN '' ELSE '.' || lpad(CAST(greatest(0, {ms}) % 1000 AS VARCHAR), 3, '0') END
  || 'Z'"""
_BAL_SQL = _ACCEPTED_SQL + """,
bal AS (
  SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
         greatest(0, max(epoch_us(event_time)) // 1000) AS ms
  FROM acc GROUP BY key)
"""

# Expected-result SQL (DuckDB, log tables as views) stating what each balance query returns.
ACCOUNT_BALANCE_SQL = _BAL_SQL + """
SELECT key, '{"count":' || count || ',"balance":' || balance || ',"time":"' || """ + _ISO_SQL.format(ms="ms") + """ || '"}' AS value
FROM bal"""
ACCOUNT_BALANCE_ENCODE_SQL = f"SELECT encode(key) AS key, encode(value) AS value FROM ({ACCOUNT_BALANCE_SQL})"
ACCOUNT_BALANCE_AS_OF_SQL = _BAL_SQL.replace(
    "FROM bank_txns)", "FROM bank_txns WHERE log_ts <= TIMESTAMPTZ '2026-03-15 00:00:00+00')") + """
SELECT key, count, balance, timezone('UTC', make_timestamp(ms * 1000)) AS time FROM bal"""
ACCOUNT_BALANCE_CHANGELOG_SQL = _ACCEPTED_SQL + """,
run AS (
  SELECT log_partition, log_offset, key,
         count(*) OVER w AS c, CAST(sum(amount) OVER w AS BIGINT) AS b,
         greatest(0, max(epoch_us(event_time)) OVER w // 1000) AS ms
  FROM acc
  WINDOW w AS (PARTITION BY key ORDER BY log_ts, log_partition, log_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT log_partition, log_offset, key,
       '{"count":' || c || ',"balance":' || b || ',"time":"' || """ + _ISO_SQL.format(ms="ms") + """ || '"}' AS value
FROM run"""
ACCOUNT_BALANCE_DAILY_SQL = _ACCEPTED_SQL + """,
days AS (SELECT DISTINCT key, CAST(timezone('UTC', log_ts) AS DATE) AS day FROM acc)
SELECT d.day, d.key, count(*) AS count, CAST(sum(a.amount) AS BIGINT) AS balance,
       timezone('UTC', make_timestamp(greatest(0, max(epoch_us(a.event_time)) // 1000) * 1000)) AS time
FROM days d JOIN acc a ON a.key = d.key AND CAST(timezone('UTC', a.log_ts) AS DATE) <= d.day
GROUP BY d.day, d.key"""
ACCOUNT_AVERAGE_BALANCE_SQL = _ACCEPTED_SQL + """,
per_day AS (SELECT key, CAST(timezone('UTC', log_ts) AS DATE) AS day, sum(amount) AS s FROM acc GROUP BY 1, 2),
calendar AS (
  SELECT key, CAST(unnest(generate_series(min(day), (SELECT CAST(timezone('UTC', max(log_ts)) AS DATE) FROM bank_txns), INTERVAL 1 DAY)) AS DATE) AS day
  FROM per_day GROUP BY key),
closing AS (
  SELECT c.key, c.day, sum(p.s) OVER (PARTITION BY c.key ORDER BY c.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM calendar c LEFT JOIN per_day p ON p.key = c.key AND p.day = c.day)
SELECT key, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days, sum(balance)::DOUBLE / count(*) AS average_balance
FROM closing GROUP BY 1, 2"""
LATEST_TRANSACTION_PER_ACCOUNT_SQL = _ACCEPTED_SQL + """
SELECT key, log_partition, log_offset, log_ts, amount, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY log_ts DESC, log_partition DESC, log_offset DESC) AS k
  FROM acc) WHERE k = 1"""
OVERDRAWN_ACCOUNTS_SQL = _ACCEPTED_SQL + """,
run AS (
  SELECT *, CAST(sum(amount) OVER (PARTITION BY key ORDER BY log_ts, log_partition, log_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running
  FROM acc),
firsts AS (
  SELECT key, log_ts, running, row_number() OVER (PARTITION BY key ORDER BY log_ts, log_partition, log_offset) AS k
  FROM run WHERE running < 0)
SELECT f.key, f.log_ts AS first_log_ts, f.running AS balance_after, m.min_balance
FROM firsts f JOIN (SELECT key, min(running) AS min_balance FROM run GROUP BY key) m USING (key) WHERE f.k = 1"""
LATE_TRANSACTIONS_SQL = _ACCEPTED_SQL + """
SELECT log_partition, log_offset, key, event_time, prior_max,
       epoch_us(prior_max) // 1000 - epoch_us(event_time) // 1000 AS lag_ms
FROM (SELECT *, max(event_time) OVER (PARTITION BY key ORDER BY log_ts, log_partition, log_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM acc)
WHERE event_time < prior_max"""
TRANSACTION_DECODE_SQL = _DECODE_SQL + """
SELECT log_partition, log_offset, log_ts, key, amount, et AS event_time, producer_id, producer_seq
FROM dec WHERE reason IS NULL"""
TRANSACTION_REJECTS_SQL = _DECODE_SQL + """
SELECT log_partition, log_offset, key, value, reason FROM dec WHERE reason IS NOT NULL"""
TRANSACTION_RESEND_DEDUP_SQL = """
SELECT log_partition, log_offset, log_ts, key, value, producer_id, producer_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY producer_id, producer_seq ORDER BY log_ts, log_partition, log_offset) AS rn
  FROM (SELECT DISTINCT * FROM bank_txns))
WHERE producer_id IS NULL OR producer_seq IS NULL OR rn = 1"""
LOG_COPY_DEDUP_SQL = "SELECT DISTINCT log_partition, log_offset, log_ts, key, value, producer_id, producer_seq FROM bank_txns"
TOP_ACCOUNTS_BY_BALANCE_SQL = _BAL_SQL + """
SELECT CAST(row_number() OVER (ORDER BY balance DESC, key) AS INT) AS rank, key, balance
FROM bal ORDER BY balance DESC, key LIMIT 10"""
ACCOUNT_DAILY_TOTALS_SQL = _ACCEPTED_SQL + """
SELECT key, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS count, CAST(sum(amount) AS BIGINT) AS total
FROM acc GROUP BY 1, 2"""
RESEND_REPORT_SQL = """
WITH rec AS (SELECT DISTINCT log_partition, log_offset, producer_id, producer_seq FROM bank_txns
             WHERE producer_id IS NOT NULL),
sends AS (SELECT producer_id, producer_seq, count(*) AS n FROM rec GROUP BY 1, 2)
SELECT producer_id, CAST(sum(n) AS BIGINT) AS records,
       CAST(sum(CASE WHEN producer_seq IS NULL THEN 0 ELSE n - 1 END) AS BIGINT) AS resends,
       max(producer_seq) AS max_seq
FROM sends GROUP BY producer_id"""
TRANSACTION_INCREMENT_READ_SQL = """
WITH mids AS (SELECT log_partition, (min(log_offset) + max(log_offset)) // 2 AS mid FROM bank_txns GROUP BY 1)
SELECT DISTINCT b.log_partition, b.log_offset, b.log_ts, b.key, b.value, b.producer_id, b.producer_seq
FROM bank_txns b JOIN mids m USING (log_partition) WHERE b.log_offset >= m.mid"""
LOG_PARTITION_SUMMARY_SQL = """
SELECT log_partition, count(DISTINCT log_offset) AS records, count(*) AS rows,
       count(*) - count(DISTINCT log_offset) AS copies, min(log_offset) AS min_offset, max(log_offset) AS max_offset,
       min(log_ts) AS first_ts, max(log_ts) AS last_ts
FROM bank_txns GROUP BY log_partition"""
ACCOUNT_BALANCE_CUSTOM_FOLD_SQL = _BAL_SQL + """
SELECT key, count, balance, timezone('UTC', make_timestamp(ms * 1000)) AS time FROM bal"""


def added_to_balances(store: StoredTable, accepted: DataFrame) -> Change:
    """The change that adds ``accepted`` transactions to the stored balances: counts and balances add, the later time wins."""
    table = accepted.groupBy("key").agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("balance"),
                                        F.max("event_time").alias("max_time"))
    by = F.xxhash64("key")
    if store.current_version() is None:
        return Change(table, by)
    table = written_once(table)
    buckets = store.touched(table, by)
    joined = store.table(buckets=buckets).alias("o").join(table.alias("n"), on="key", how="full")
    return Change(joined.select(
        "key", (F.coalesce("o.count", F.lit(0)) + F.coalesce("n.count", F.lit(0))).alias("count"),
        (F.coalesce("o.balance", F.lit(0)) + F.coalesce("n.balance", F.lit(0))).alias("balance"),
        F.greatest("o.max_time", "n.max_time").alias("max_time")), by, buckets)


def merge_transactions(store: StoredTable, log: DataFrame, keep_rejects: bool = False) -> DataFrame:
    """Merge transactions not yet merged into the stored balance table.

    Re-sends are dropped inside the new records and against the producer sends the
    table has already seen, a side table that is cut by sender and stretch of numbers, so a
    merge reads only the stretches that its records belong to. ``keep_rejects`` stores records
    that fail decoding in a side table ``rejects``, with reasons.
    """
    new = store.unmerged(log)
    by_send = F.xxhash64("producer_id", F.floor(F.col("producer_seq") / SENDS_TOGETHER))
    sent = F.col("producer_id").isNotNull() & F.col("producer_seq").isNotNull()
    fresh = drop_resends(decoded_log(new))
    if store.current_version() is not None:
        seen = store.table("sends", store.touched(new.filter(sent), by_send))
        fresh = fresh.join(seen, on=["producer_id", "producer_seq"], how="left_anti")
    fresh = written_once(fresh)
    # After re-send removal a send is one row.
    sends = fresh.filter(sent).select("producer_id", "producer_seq")
    changes = {"table": added_to_balances(store, typed_rows(present_rows(fresh))), "sends": Change(sends, by_send, added=True)}
    if keep_rejects:
        changes["rejects"] = Change(reject_rows(present_rows(fresh)), F.xxhash64("key"), added=True)
    store.commit(changes, new)
    stored = store.table()
    return stored.select("key", balance_json(F.col("count"), F.col("balance"),
                                             clamp_to_epoch_millis(F.col("max_time"))).alias("value"))


def account_balance_upsert(spark: SparkSession, data_dir: str, cut: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Balances kept by merging: a table of the records before ``cut``, then later records merged in."""
    log = read_log(spark, data_dir, "bank_txns")
    store = StoredTable(spark, new_run_dir(spark, "account_balance_upsert"))
    merge_transactions(store, log.filter(F.col("log_ts") < F.lit(cut)))
    return merge_transactions(store, log)


ACCOUNT_BALANCE_UPSERT_SQL = ACCOUNT_BALANCE_SQL
OVERDRAFT_EPISODES_SQL = _ACCEPTED_SQL + """,
run AS (
  SELECT *, sum(amount) OVER w AS now, sum(amount) OVER w - amount AS was FROM acc
  WINDOW w AS (PARTITION BY key ORDER BY log_ts, log_partition, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
spells AS (
  SELECT *, count(*) FILTER (WHERE was >= 0 AND now < 0) OVER (
    PARTITION BY key ORDER BY log_ts, log_partition, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
  FROM run WHERE was < 0 OR now < 0)
SELECT arg_min(log_partition, (log_ts, log_partition, log_offset)) AS log_partition,
       arg_min(log_offset, (log_ts, log_partition, log_offset)) AS log_offset, key, min(log_ts) AS opened_at,
       max(log_ts) FILTER (WHERE now >= 0) AS closed_at, CAST(min(now) AS BIGINT) AS lowest
FROM spells GROUP BY key, spell"""
