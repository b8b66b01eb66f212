"""Erasing deleted users' profiles from enriched purchases that were stored before the delete.

Enrichment copies a profile's text into every purchase of its user. Deleting the user in
the profile log leaves those copies behind. Stored purchases therefore remember which
profile record they copied, and a delete erases the copies of all records before it.
Intermediate results refer to profiles by position and hold no profile text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.buckets import BucketedTable
from keyflow.plans.enrichment import _LOGS_SQL, enriched_value, profile_as_of, profile_changes, purchases
from keyflow.session import new_run_dir
from keyflow.sources.logs import LOG_ORDER, read_log

STORED = ("log_partition int, log_offset long, key string, value string, purchase_length int, "
          "profile_at struct<log_ts: timestamp, log_partition: int, log_offset: long>, erased boolean")


def _position(partition: str, offset: str) -> Column:
    return F.concat_ws(":", partition, offset)


def enriched_with_origin(purchase_rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases enriched with the profile in force when they were appended, and which record it came from."""
    named = profiles.withColumn("value", F.when(F.col("value").isNotNull(), _position("log_partition", "log_offset")))
    texts = profiles.filter("value is not null").select(
        _position("log_partition", "log_offset").alias("profile"), F.struct(*LOG_ORDER).alias("profile_at"),
        F.col("value").alias("text")).dropDuplicates(["profile"])
    return profile_as_of(purchase_rows, named).join(texts, "profile", "left").select(
        "log_partition", "log_offset", "key", enriched_value(F.col("value"), F.col("text")).alias("value"),
        F.length("value").alias("purchase_length"), "profile_at", F.lit(False).alias("erased"))


def store_enriched(spark: SparkSession, log: DataFrame, profile_log: DataFrame, out_dir: str) -> tuple[BucketedTable, BucketedTable]:
    """Store the enriched purchases as a left and an inner output, both cut into buckets by user."""
    left, inner = (BucketedTable(spark, f"{out_dir}/{name}", "key", STORED) for name in ("left", "inner"))
    left.replace(enriched_with_origin(purchases(log), profile_changes(profile_log)))
    inner.replace(left.read().filter("profile_at is not null"))
    return left, inner


def erase_deleted(table: BucketedTable, profile_log: DataFrame, keep_purchases: bool = True) -> None:
    """Erase the profiles that a later delete of their user covers, also if the user came back since.

    Only buckets that hold such a profile are rewritten, and their old files removed.
    Purchases stay, without a profile and marked as ``erased``; ``keep_purchases=False``
    drops them, as the inner output has purchases with a profile only. Erasing again finds
    nothing to do.
    """
    deletes = profile_changes(profile_log).filter("value is null").groupBy("key").agg(F.max(F.struct(*LOG_ORDER)).alias("deleted_at"))
    covered = F.coalesce(F.col("profile_at") < F.col("deleted_at"), F.lit(False))
    buckets = table.touched(table.read().select("key", "profile_at").join(deletes, "key").filter(covered))
    if not buckets:
        return
    rows = table.read(buckets).join(deletes, "key", "left").withColumn("now", covered)
    if not keep_purchases:
        rows = rows.filter("not now")
    bare = F.concat(F.substr("value", F.lit(1), F.length(F.lit("Purchase=")) + F.col("purchase_length")), F.lit(",UserInfo=null"))
    table.replace(rows.select(
        "log_partition", "log_offset", "key", F.when(F.col("now"), bare).otherwise(F.col("value")).alias("value"), "purchase_length",
        F.when(~F.col("now"), F.col("profile_at")).alias("profile_at"), (F.col("erased") | F.col("now")).alias("erased")), buckets)


def run_erasure(spark: SparkSession, log: DataFrame, profile_log: DataFrame, out_dir: str) -> tuple[BucketedTable, BucketedTable]:
    """Store both outputs of the enrichment, then erase what later deletes cover from both."""
    left, inner = store_enriched(spark, log, profile_log, out_dir)
    erase_deleted(left, profile_log)
    erase_deleted(inner, profile_log, keep_purchases=False)
    return left, inner


def enriched_purchase_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched purchase after the erasure, and whether it lost its profile to it."""
    left, _ = run_erasure(spark, read_log(spark, data_dir, "purchase_log"), read_log(spark, data_dir, "profile_log"),
                          new_run_dir(spark, "enriched_purchase_erasure"))
    return left.read().select("log_partition", "log_offset", "key", "value", "erased")


# Expected-result SQL (DuckDB, log tables as views).
ENRICHED_PURCHASE_ERASURE_SQL = _LOGS_SQL + """,
deletes AS (SELECT key, max(rn) AS rn FROM numbered WHERE value IS NULL GROUP BY key),
copied AS (
  SELECT u.log_partition, u.log_offset, u.key, u.pv, n.value AS profile, coalesce(n.value IS NOT NULL AND n.rn < d.rn, false) AS erased
  FROM (SELECT *, max(rn) OVER (PARTITION BY key ORDER BY log_ts, kind, log_partition, log_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_rn FROM u) u
  LEFT JOIN numbered n ON n.key = u.key AND n.rn = u.last_rn LEFT JOIN deletes d ON d.key = u.key
  WHERE u.kind = 1)
SELECT log_partition, log_offset, key,
       'Purchase=' || pv || CASE WHEN profile IS NULL OR erased THEN ',UserInfo=null' ELSE ',UserInfo=[' || profile || ']' END AS value,
       erased
FROM copied"""
