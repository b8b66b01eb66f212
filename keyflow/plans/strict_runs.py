"""Where jobs in strict mode would stop.

``run_word_count``, ``run_favourite_color`` and ``run_account_balance`` quarantine bad records,
or fail at one with ``strict=True``. This report says beforehand where each log partition
would stop, why, and how much of it would stay unread.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans import balances, colors, words
from keyflow.sources.logs import read_log


def partition_stops(name: str, log: DataFrame, rejects: DataFrame) -> DataFrame:
    """The first of the ``rejects`` (``log_partition, log_offset, log_ts, reason``) in every partition of ``log``.

    There is one row per log partition, so the stops are small enough to broadcast.
    """
    stops = rejects.groupBy("log_partition").agg(
        F.min(F.struct("log_offset", "log_ts", "reason")).alias("stop"), F.count_distinct("log_offset").alias("stops"))
    unread = log.select("log_partition", "log_offset").join(F.broadcast(stops), "log_partition").filter(
        F.col("log_offset") >= F.col("stop.log_offset"))
    return unread.groupBy("log_partition", "stop", "stops").agg(F.count_distinct("log_offset").alias("unread")).select(
        F.lit(name).alias("log"), "log_partition", "stop.log_offset", "stop.log_ts", "stop.reason", "unread", "stops")


def strict_run_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and partition: the record that stops a strict run, and how many records it leaves unread."""
    rejects = {"word_lines": words.rejected_lines, "color_votes": colors.stopping_votes, "bank_txns": balances.stopping_transactions}
    logs = {name: read_log(spark, data_dir, name) for name in rejects}
    return reduce(DataFrame.union, [partition_stops(name, log, rejects[name](log)) for name, log in logs.items()])


# Expected-result SQL (DuckDB, log tables as views).
STRICT_RUN_STOPS_SQL = f"""
WITH stopping AS (
  SELECT DISTINCT 'word_lines' AS log, log_partition, log_offset, log_ts, 'null_value' AS reason FROM word_lines WHERE value IS NULL
  UNION ALL
  SELECT 'color_votes', log_partition, log_offset, v.log_ts, r.reason FROM ({colors.VOTE_REJECTS_SQL}) r
  JOIN (SELECT DISTINCT log_partition, log_offset, log_ts FROM color_votes) v USING (log_partition, log_offset)
  UNION ALL
  SELECT 'bank_txns', log_partition, log_offset, v.log_ts, r.reason FROM ({balances.TRANSACTION_REJECTS_SQL}) r
  JOIN (SELECT DISTINCT log_partition, log_offset, log_ts FROM bank_txns) v USING (log_partition, log_offset)),
records AS (
  SELECT DISTINCT 'word_lines' AS log, log_partition, log_offset FROM word_lines
  UNION ALL SELECT DISTINCT 'color_votes', log_partition, log_offset FROM color_votes
  UNION ALL SELECT DISTINCT 'bank_txns', log_partition, log_offset FROM bank_txns),
firsts AS (
  SELECT log, log_partition, min(log_offset) AS log_offset, arg_min(log_ts, log_offset) AS log_ts,
         arg_min(reason, log_offset) AS reason, count(*) AS stops
  FROM stopping GROUP BY 1, 2)
SELECT f.log, f.log_partition, f.log_offset, f.log_ts, f.reason, count(*) AS unread, f.stops
FROM firsts f JOIN records r ON r.log = f.log AND r.log_partition = f.log_partition AND r.log_offset >= f.log_offset
GROUP BY ALL"""
