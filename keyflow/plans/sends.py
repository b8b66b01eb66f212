"""Records that were sent but never reached a log.

A sender numbers its sends by ones, so a number that no log holds is a lost record. What
arrived is told as unbroken runs of numbers: a sender that lost nothing has one run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.running import running_aggregates
from keyflow.sources.logs import read_log

SENDER = ["logs", "producer_id"]

# The logs that share their senders' counters, by the name of the group.
SENDER_LOGS = {"transactions": ["bank_txns"], "users": ["profile_log", "purchase_log"]}


def send_runs(records: DataFrame) -> DataFrame:
    """Unbroken runs of send numbers per sender, and how many numbers are missing before each.

    ``records`` has ``logs, producer_id, producer_seq, log_ts``. A run starts at a number whose
    predecessor never arrived and ends at the last number before the next start. Both are
    found by running aggregates, so a sender of a large share of all records is split.
    """
    sent = records.filter("producer_id is not null and producer_seq is not null")
    arrived = sent.groupBy(*SENDER, "producer_seq").agg(F.min("log_ts").alias("log_ts"))
    starts = running_aggregates(arrived, SENDER, ["producer_seq"], {
        "before": ("max", F.struct("producer_seq", "log_ts"))}, include_current=False).filter(
        "before is null or before.producer_seq < producer_seq - 1")
    runs = running_aggregates(starts, SENDER, ["producer_seq"], {
        "next": ("min", F.struct("producer_seq", "before"))}, include_current=False, reverse=True)
    # Of the records with the greatest number the earliest counts, hence the negative time.
    ends = sent.groupBy(*SENDER).agg(F.max(F.struct("producer_seq", (-F.unix_micros("log_ts")).alias("ago"))).alias("end"))
    return runs.join(ends, SENDER).select(
        *SENDER, F.col("producer_seq").alias("first_seq"),
        F.coalesce("next.before.producer_seq", "end.producer_seq").alias("last_seq"), F.col("log_ts").alias("first_ts"),
        F.coalesce("next.before.log_ts", F.timestamp_micros(-F.col("end.ago"))).alias("last_ts"),
        (F.col("producer_seq") - F.col("before.producer_seq") - 1).alias("missing"))


def lost_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of sends per sender over all logs that carry send numbers, and the losses between them."""
    parts = [read_log(spark, data_dir, table).select(F.lit(name).alias("logs"), "producer_id", "producer_seq", "log_ts")
             for name, tables in SENDER_LOGS.items() for table in tables]
    return send_runs(reduce(DataFrame.unionByName, parts))


# Expected-result SQL (DuckDB, log tables as views).
LOST_SENDS_SQL = """
WITH sent AS (
  SELECT 'transactions' AS logs, producer_id, producer_seq, log_ts FROM bank_txns
  UNION ALL SELECT 'users', producer_id, producer_seq, log_ts FROM profile_log
  UNION ALL SELECT 'users', producer_id, producer_seq, log_ts FROM purchase_log),
arrived AS (
  SELECT logs, producer_id, producer_seq AS seq, min(log_ts) AS ts FROM sent
  WHERE producer_id IS NOT NULL AND producer_seq IS NOT NULL GROUP BY ALL),
numbered AS (SELECT *, seq - row_number() OVER (PARTITION BY logs, producer_id ORDER BY seq) AS run FROM arrived),
runs AS (
  SELECT logs, producer_id, min(seq) AS first_seq, max(seq) AS last_seq, arg_min(ts, seq) AS first_ts, arg_max(ts, seq) AS last_ts
  FROM numbered GROUP BY logs, producer_id, run)
SELECT *, first_seq - lag(last_seq) OVER (PARTITION BY logs, producer_id ORDER BY first_seq) - 1 AS missing FROM runs"""
