"""Purchase enrichment against a changing profile table.

Profiles arrive as a keyed change log: a value sets a user's profile, a null value
(tombstone) deletes it. Purchases are joined to the profile by user key in two
ways:

* against the final table (a snapshot: each key's last record, tombstones
  applied), as a replay over the whole history sees it;
* as of each purchase: the last profile record of the user not after the purchase
  (on equal append time the profile record counts as earlier), as a live run that
  keeps its table current sees it.

The snapshot join is an equi-join on the user key. It is left to Spark's adaptive
execution: the snapshot is broadcast only when its measured size is below the
broadcast threshold, otherwise both sides are shuffled on the key and a buyer
holding a large share of purchases is split by the skew-join optimisation. The
as-of join unions both logs and takes a hot-key-safe running "last profile so far"
per user (``keyflow.operators.running``), so no user's history sits in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.latest import latest_per_key
from keyflow.operators.running import running_aggregates
from keyflow.operators.upsert import Change, StoredTable
from keyflow.session import new_run_dir, written_once
from keyflow.sources.logs import LOG_ORDER, drop_copies, read_log
from keyflow.sources.sinks import write_table

PURCHASE_COLUMNS = ["log_partition", "log_offset", "log_ts", "key", "value"]

# Point in time used by the registered point-in-time queries.
DEFAULT_AS_OF = _dt.datetime(2026, 3, 15, 0, 0, 0, tzinfo=_dt.timezone.utc)


def purchases(log: DataFrame) -> DataFrame:
    """Purchase records once each, with a key and a value."""
    return drop_copies(log, ["log_ts", "key", "value"]).filter(
        F.col("key").isNotNull() & F.col("value").isNotNull())


def profile_records(log: DataFrame) -> DataFrame:
    """Profile change records once each, null keys dropped (a null value is a delete)."""
    return drop_copies(log, ["log_ts", "key", "value"]).filter(F.col("key").isNotNull())


def profile_changes(log: DataFrame) -> DataFrame:
    """Profile change rows with a key, landed copies left in.

    For "last record per key" (snapshot, compaction, as-of lookups) a copy is an
    equal row at the same log position, so it cannot change the answer; skipping
    the copy removal saves a full shuffle of the profile log.
    """
    return log.select("log_partition", "log_offset", "log_ts", "key", "value").filter(F.col("key").isNotNull())


def compacted(profiles: DataFrame) -> DataFrame:
    """Each key's last record in log order, tombstones kept, as log compaction leaves it."""
    return latest_per_key(profiles, ["key"], ["log_partition", "log_offset", "log_ts", "value"])


def snapshot(profiles: DataFrame) -> DataFrame:
    """The lookup table: ``key, profile, updated_at`` for keys whose last record is not a delete."""
    return compacted(profiles).filter(F.col("value").isNotNull()).select(
        "key", F.col("value").alias("profile"), F.col("log_ts").alias("updated_at"))


def enriched_value(purchase: Column, profile: Column) -> Column:
    """``Purchase=<p>,UserInfo=[<profile>]``, or ``Purchase=<p>,UserInfo=null`` without a profile."""
    return F.when(profile.isNotNull(), F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=["), profile,
                                                 F.lit("]"))).otherwise(
        F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=null")))


def snapshot_join(purchase_rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
    joined = purchase_rows.join(table.select("key", "profile"), on="key", how=how)
    return joined.select("log_partition", "log_offset", "key",
                         enriched_value(F.col("value"), F.col("profile")).alias("value"))


def user_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profile of every user, deletes applied."""
    return snapshot(profile_changes(read_log(spark, data_dir, "profile_log")))


def purchase_enrichment_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with its buyer's final profile, or the null marker."""
    table = snapshot(profile_changes(read_log(spark, data_dir, "profile_log")))
    joined = snapshot_join(purchases(read_log(spark, data_dir, "purchase_log")), table, "left")
    return write_table(joined, f"{new_run_dir(spark, 'purchase_enrichment_left')}/left")


def purchase_enrichment_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose buyer has a final profile, with it."""
    table = snapshot(profile_changes(read_log(spark, data_dir, "profile_log")))
    joined = snapshot_join(purchases(read_log(spark, data_dir, "purchase_log")), table, "inner")
    return write_table(joined, f"{new_run_dir(spark, 'purchase_enrichment_inner')}/inner")


def profile_as_of(purchase_rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases with ``seen`` (a profile record preceded them) and ``profile`` (in force, null if deleted)."""
    marks = profiles.select("key", "log_ts", F.lit(0).alias("kind"), "log_partition", "log_offset",
                            F.lit(None).cast("string").alias("purchase"),
                            F.struct(*[F.col(c) for c in LOG_ORDER], F.col("value").alias("profile")).alias("rec"))
    buys = purchase_rows.select("key", "log_ts", F.lit(1).alias("kind"), "log_partition", "log_offset",
                                F.col("value").alias("purchase"),
                                F.lit(None).cast(marks.schema["rec"].dataType).alias("rec"))
    running = running_aggregates(
        marks.unionByName(buys), keys=["key"], order=["log_ts", "kind", "log_partition", "log_offset"],
        aggregates={"last": ("max", F.col("rec"))})
    return running.filter(F.col("kind") == 1).select(
        "log_partition", "log_offset", "log_ts", "key", F.col("purchase").alias("value"),
        F.col("last").isNotNull().alias("seen"), F.col("last.profile").alias("profile"))


def _as_of_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_as_of(purchases(read_log(spark, data_dir, "purchase_log")),
                         profile_changes(read_log(spark, data_dir, "profile_log")))


def purchase_enrichment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the profile in force when it was appended (deletes respected)."""
    rows = _as_of_rows(spark, data_dir)
    return rows.select("log_partition", "log_offset", "key",
                       enriched_value(F.col("value"), F.col("profile")).alias("value"))


def purchase_enrichment_as_of_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that had a live profile when appended, with that version."""
    rows = _as_of_rows(spark, data_dir).filter(F.col("profile").isNotNull())
    return rows.select("log_partition", "log_offset", "key",
                       enriched_value(F.col("value"), F.col("profile")).alias("value"))


def unmatched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases without a profile when appended: unknown users and deleted users."""
    rows = _as_of_rows(spark, data_dir).filter(F.col("profile").isNull())
    return rows.select("log_partition", "log_offset", "key", "value",
                       F.when(F.col("seen"), F.lit("deleted")).otherwise(F.lit("unknown_user")).alias("reason"))


def enrichment_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose profile at append time differs from the final profile."""
    profiles = profile_changes(read_log(spark, data_dir, "profile_log"))
    rows = profile_as_of(purchases(read_log(spark, data_dir, "purchase_log")), profiles)
    final = snapshot(profiles).select("key", F.col("profile").alias("final_profile"))
    joined = rows.join(final, on="key", how="left")
    return joined.filter(~F.col("profile").eqNullSafe(F.col("final_profile"))).select(
        "log_partition", "log_offset", "key", F.col("profile").alias("as_of_profile"), "final_profile")


def profile_log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile log compacted to each key's last record, tombstones kept."""
    return compacted(profile_changes(read_log(spark, data_dir, "profile_log"))).select(
        "log_partition", "log_offset", "log_ts", "key", "value")


def versions(profiles: DataFrame) -> DataFrame:
    """Every profile record as a version valid from its append time to the key's next record."""
    running = running_aggregates(
        profiles, keys=["key"], order=LOG_ORDER,
        aggregates={"valid_to": ("min", F.col("log_ts"))}, include_current=False, reverse=True)
    return running.select("key", "log_partition", "log_offset", F.col("value").alias("profile"),
                          F.col("log_ts").alias("valid_from"), "valid_to")


def profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of every profile with validity intervals."""
    return versions(profile_records(read_log(spark, data_dir, "profile_log")))


def _fields(profile: Column, side: str) -> Column:
    """The ``name=value`` parts of a profile text, with their place and ``side``."""
    parts = F.filter(F.split(F.coalesce(profile, F.lit("")), ","), lambda part: F.contains(part, F.lit("=")))
    return F.transform(parts, lambda part, place: F.struct(
        F.lit(side).alias("side"), place.alias("place"), F.substring_index(part, "=", 1).alias("field"),
        F.substr(part, F.locate("=", part) + 1).alias("value")))


def field_changes(profiles: DataFrame) -> DataFrame:
    """Profile fields that a record added, changed or removed against the key's record before it.

    A deleted or empty profile has no fields; of a field given twice the last one counts.
    """
    running = running_aggregates(
        profiles.select(*LOG_ORDER, "key", "value"), keys=["key"], order=LOG_ORDER,
        aggregates={"last": ("max", F.struct(*LOG_ORDER, "value"))}, include_current=False)
    fields = running.select(*LOG_ORDER, "key", F.explode(F.concat(
        _fields(F.col("last.value"), "old"), _fields(F.col("value"), "new"))).alias("f"))
    old, new = (F.max_by("f.value", F.when(F.col("f.side") == side, F.col("f.place"))).alias(f"{side}_value")
                for side in ("old", "new"))
    changes = fields.groupBy(*LOG_ORDER, "key", F.col("f.field").alias("field")).agg(old, new)
    return changes.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "log_partition", "log_offset", "log_ts", "key", "field", "old_value", "new_value")


def profile_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of profiles: every field that an update or delete changed, with old and new value."""
    return field_changes(profile_records(read_log(spark, data_dir, "profile_log")))


def purchase_count_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of purchases per user key."""
    return purchases(read_log(spark, data_dir, "purchase_log")).groupBy("key").agg(
        F.count(F.lit(1)).alias("purchases"))


def user_profile_as_of(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The profile lookup table as it stood at ``as_of``."""
    log = read_log(spark, data_dir, "profile_log").filter(F.col("log_ts") <= F.lit(as_of))
    return snapshot(profile_changes(log))


def deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose last record is a delete, when it happened, and how many versions they had."""
    profiles = profile_records(read_log(spark, data_dir, "profile_log"))
    last = latest_per_key(profiles, ["key"], ["log_ts", "value"], extra=[F.count("value").alias("versions")])
    return last.filter(F.col("value").isNull()).select("key", F.col("log_ts").alias("deleted_at"), "versions")


_LOGS_SQL = """
WITH pur AS (SELECT DISTINCT log_partition, log_offset, log_ts, key, value FROM purchase_log
             WHERE key IS NOT NULL AND value IS NOT NULL),
prof AS (SELECT DISTINCT log_partition, log_offset, log_ts, key, value FROM profile_log WHERE key IS NOT NULL),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY log_ts DESC, log_partition DESC,
                                                                       log_offset DESC) AS k FROM prof)
  WHERE k = 1),
snap AS (SELECT key, value AS profile, log_ts AS updated_at FROM last WHERE value IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY log_ts, log_partition, log_offset) AS rn FROM prof),
u AS (
  SELECT key, log_ts, 0 AS kind, log_partition, log_offset, rn, NULL AS pv FROM numbered
  UNION ALL
  SELECT key, log_ts, 1, log_partition, log_offset, NULL, value FROM pur),
at_time AS (
  SELECT u.log_partition, u.log_offset, u.key, u.pv AS value, u.last_rn IS NOT NULL AS seen, n.value AS profile
  FROM (SELECT *, max(rn) OVER (PARTITION BY key ORDER BY log_ts, kind, log_partition, log_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_rn FROM u) u
  LEFT JOIN numbered n ON n.key = u.key AND n.rn = u.last_rn
  WHERE u.kind = 1)
"""


def _fmt(value: str, profile: str) -> str:
    return (f"CASE WHEN {profile} IS NOT NULL THEN 'Purchase=' || {value} || ',UserInfo=[' || {profile} || ']' "
            f"ELSE 'Purchase=' || {value} || ',UserInfo=null' END")


# Expected-result SQL (DuckDB, log tables as views) stating what each enrichment query returns.
USER_PROFILE_TABLE_SQL = _LOGS_SQL + "SELECT * FROM snap"
PURCHASE_ENRICHMENT_LEFT_SQL = _LOGS_SQL + f"""
SELECT p.log_partition, p.log_offset, p.key, {_fmt('p.value', 's.profile')} AS value
FROM pur p LEFT JOIN snap s ON s.key = p.key"""
PURCHASE_ENRICHMENT_INNER_SQL = _LOGS_SQL + f"""
SELECT p.log_partition, p.log_offset, p.key, {_fmt('p.value', 's.profile')} AS value
FROM pur p JOIN snap s ON s.key = p.key"""
PURCHASE_ENRICHMENT_AS_OF_SQL = _LOGS_SQL + f"""
SELECT log_partition, log_offset, key, {_fmt('value', 'profile')} AS value FROM at_time"""
PURCHASE_ENRICHMENT_AS_OF_INNER_SQL = _LOGS_SQL + f"""
SELECT log_partition, log_offset, key, {_fmt('value', 'profile')} AS value FROM at_time WHERE profile IS NOT NULL"""
UNMATCHED_PURCHASES_SQL = _LOGS_SQL + """
SELECT log_partition, log_offset, key, value, CASE WHEN seen THEN 'deleted' ELSE 'unknown_user' END AS reason
FROM at_time WHERE profile IS NULL"""
ENRICHMENT_DIVERGENCE_SQL = _LOGS_SQL + """
SELECT a.log_partition, a.log_offset, a.key, a.profile AS as_of_profile, s.profile AS final_profile
FROM at_time a LEFT JOIN snap s ON s.key = a.key WHERE a.profile IS DISTINCT FROM s.profile"""
PROFILE_LOG_COMPACT_SQL = _LOGS_SQL + "SELECT log_partition, log_offset, log_ts, key, value FROM last"
PROFILE_VERSIONS_SQL = _LOGS_SQL + """
SELECT key, log_partition, log_offset, value AS profile, log_ts AS valid_from,
       lead(log_ts) OVER (PARTITION BY key ORDER BY log_ts, log_partition, log_offset) AS valid_to
FROM prof"""
PURCHASE_COUNT_BY_USER_SQL = _LOGS_SQL + "SELECT key, count(*) AS purchases FROM pur GROUP BY key"
USER_PROFILE_AS_OF_SQL = USER_PROFILE_TABLE_SQL.replace(
    "FROM profile_log WHERE key IS NOT NULL)",
    "FROM profile_log WHERE key IS NOT NULL AND log_ts <= TIMESTAMPTZ '2026-03-15 00:00:00+00')")
DELETED_USERS_SQL = _LOGS_SQL + """
SELECT l.key, l.log_ts AS deleted_at, (SELECT count(value) FROM prof p WHERE p.key = l.key) AS versions
FROM last l WHERE l.value IS NULL"""


def merge_profiles(store: StoredTable, log: DataFrame) -> DataFrame:
    """Merge profile changes not yet merged: each key's last new record replaces or deletes it."""
    new = store.unmerged(log)
    last = written_once(compacted(profile_changes(new)))
    by, buckets = F.xxhash64("key"), None
    upserts = last.filter(F.col("value").isNotNull()).select(
        "key", F.col("value").alias("profile"), F.col("log_ts").alias("updated_at"))
    if store.current_version() is None:
        table = upserts
    else:
        buckets = store.touched(last, by)
        table = store.table(buckets=buckets).join(last.select("key"), on="key", how="left_anti").unionByName(upserts)
    store.commit({"table": Change(table, by, buckets)}, new)
    return store.table()


def user_profile_upsert(spark: SparkSession, data_dir: str, cut: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The profile lookup table kept by merging: built from records before ``cut``, later changes merged in."""
    log = read_log(spark, data_dir, "profile_log")
    store = StoredTable(spark, new_run_dir(spark, "user_profile_upsert"))
    merge_profiles(store, log.filter(F.col("log_ts") < F.lit(cut)))
    return merge_profiles(store, log)


USER_PROFILE_UPSERT_SQL = USER_PROFILE_TABLE_SQL
