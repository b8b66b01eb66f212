"""Repairing quarantined transactions, and adding them to the stored balances exactly once.

Some senders write a transaction's time with an offset, as a bare date or as epoch
milliseconds. Such records are rejected when they arrive, but nothing in them is missing.
A repair reads the quarantine kept beside the stored balances, adds what it can read to
them, and moves those records from the quarantine to a table of repaired ones. All of this
is one new version of the stored table, so a repair that crashes has changed nothing, and
one that runs again finds nothing left to add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.transactions import clamp_to_epoch_millis, decode_transactions
from keyflow.operators.upsert import Change, StoredTable
from keyflow.plans.balances import _DECODE_SQL, added_to_balances, merge_transactions
from keyflow.session import new_run_dir, written_once
from keyflow.sources.logs import RECORD_ID, read_log

REJECT_COLUMNS = [*RECORD_ID, "key", "value", "reason"]


def repair_rejects(store: StoredTable) -> None:
    """Add quarantined transactions whose time can be read after all to the stored balances.

    ``store`` is filled by ``merge_transactions(..., keep_rejects=True)``. What can't be
    repaired stays in its table ``rejects`` with the reason; its table ``repaired`` remembers
    the rest. Only the buckets of accounts with repaired records are rewritten.
    """
    read = written_once(decode_transactions(store.table("rejects").drop("reason"), repair=True))
    repaired = read.filter("reason is null").select(*RECORD_ID, "key", "amount", "event_time")
    by = F.xxhash64("key")
    buckets = store.touched(repaired, by)
    left = read.filter("reason is not null").select(*REJECT_COLUMNS)
    store.commit({
        "table": added_to_balances(store, repaired),
        "rejects": Change(left.filter(store.bucket(by).isin(buckets)), by, buckets),
        "repaired": Change(repaired, by, added=True),
    }, repaired.limit(0))


def repaired_accounts(store: StoredTable) -> DataFrame:
    """Accounts with repaired records: their number and total, and the account's count, balance and latest time now."""
    repaired = store.table("repaired").groupBy("key").agg(
        F.count(F.lit(1)).alias("repaired"), F.sum("amount").alias("repaired_total"))
    return repaired.join(store.table(), "key").select(
        "key", "repaired", "repaired_total", "count", "balance",
        F.timestamp_millis(clamp_to_epoch_millis(F.col("max_time"))).alias("time"))


def transaction_reject_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose stored balance changed because quarantined transactions were repaired."""
    store = StoredTable(spark, new_run_dir(spark, "transaction_reject_repair"))
    merge_transactions(store, read_log(spark, data_dir, "bank_txns"), keep_rejects=True)
    repair_rejects(store)
    return repaired_accounts(store)


# Expected-result SQL (DuckDB, log tables as views).
TRANSACTION_REJECT_REPAIR_SQL = _DECODE_SQL + """,
once AS (
  SELECT *, json_type(value, '$.time') AS ttype, value ->> '$.time' AS ttext FROM (
    SELECT *, row_number() OVER (PARTITION BY producer_id, producer_seq ORDER BY log_ts, log_partition, log_offset) AS rn
    FROM dec)
  WHERE (producer_id IS NULL OR producer_seq IS NULL OR rn = 1) AND (reason IS NULL OR reason = 'bad_time')),
timed AS (
  SELECT *, CASE
    WHEN reason IS NULL THEN epoch_ms(et)
    WHEN ttype = 'VARCHAR' AND regexp_full_match(ttext, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN epoch_ms(try_strptime(ttext, '%Y-%m-%d'))
    WHEN ttype = 'VARCHAR' AND regexp_full_match(ttext, '[0-9-]{10}T[0-9:]{8}(\\.[0-9]{1,9})?[+-]([01][0-9]:[0-5][0-9]|18:00)')
         AND right(ttext, 5) <= '18:00'
      THEN epoch_ms(try_strptime(left(ttext, 19), '%Y-%m-%dT%H:%M:%S'))
           + CAST(rpad(coalesce(regexp_extract(ttext, '\\.([0-9]+)', 1), ''), 3, '0') AS INT)
           - CAST(left(right(ttext, 6), 1) || '1' AS INT) * 60000
             * (60 * CAST(left(right(ttext, 5), 2) AS INT) + CAST(right(ttext, 2) AS INT))
    WHEN ttype IN ('BIGINT', 'UBIGINT') AND try_cast(ttext AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
      THEN CAST(ttext AS BIGINT) END AS ms
  FROM once)
SELECT key, count(*) FILTER (WHERE reason IS NOT NULL) AS repaired,
       CAST(sum(amount) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS repaired_total,
       count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
       timezone('UTC', make_timestamp(greatest(0, max(ms)) * 1000)) AS time
FROM timed WHERE ms IS NOT NULL GROUP BY key HAVING repaired > 0"""
