"""User keys that belong to one person, linked by e-mail addresses and handles they share.

A person who signed up twice has two keys, and their profiles may share an address or a
handle. Every key is linked to the first key with the same one, so an address that very
many keys share costs a link each and not a pair each. Chains of links make a person.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.components import connected_components
from keyflow.plans.enrichment import profile_changes, snapshot
from keyflow.session import written_once
from keyflow.sources.logs import read_log

# Profile fields that tell persons apart.
IDENTIFYING_FIELDS = ["Email", "Handle"]


def profile_field(profile: Column, name: str) -> Column:
    """The text after ``name=`` in a profile; of a field given twice the last one, null without any."""
    parts = F.filter(F.split(profile, ","), lambda part: F.startswith(part, F.lit(f"{name}=")))
    return F.substr(F.get(parts, F.size(parts) - 1), F.lit(len(name) + 2))


def identity_groups(profiles: DataFrame, fields: Sequence[str] = tuple(IDENTIFYING_FIELDS)) -> DataFrame:
    """``key, person, keys`` for every row of ``profiles`` (distinct ``key``, ``profile``).

    ``person`` is the first of the person's keys in byte order, ``keys`` how many there are.
    Empty field values link nothing.
    """
    people = written_once(profiles.select("key", F.array(*[F.struct(
        F.lit(name).alias("field"), profile_field(F.col("profile"), name).alias("text")) for name in fields]).alias("ids")))
    ids = people.select("key", F.inline("ids")).filter("text <> ''")
    firsts = ids.groupBy("field", "text").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = ids.join(firsts, ["field", "text"]).select(F.col("key").alias("a"), F.col("first").alias("b"))
    linked = connected_components(links)
    sizes = linked.groupBy("component").agg(F.count(F.lit(1)).alias("keys"))
    persons = linked.join(sizes, "component").withColumnRenamed("node", "key")
    return people.join(persons, "key", "left").select(
        "key", F.coalesce("component", "key").alias("person"), F.coalesce("keys", F.lit(1)).cast("long").alias("keys"))


def user_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every user key with a current profile."""
    return identity_groups(snapshot(profile_changes(read_log(spark, data_dir, "profile_log"))))


# Expected-result SQL (DuckDB, log tables as views).
USER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE snap AS (
  SELECT key, string_split(value, ',') AS parts FROM (
    SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY log_ts DESC, log_partition DESC, log_offset DESC) AS k
    FROM profile_log WHERE key IS NOT NULL)
  WHERE k = 1 AND value IS NOT NULL),
ids AS (
  SELECT key, 'e' || substr(list_filter(parts, lambda p: starts_with(p, 'Email='))[-1], 7) AS id FROM snap
  UNION ALL SELECT key, 'h' || substr(list_filter(parts, lambda p: starts_with(p, 'Handle='))[-1], 8) FROM snap),
links AS (SELECT a.key AS a, b.key AS b FROM ids a JOIN ids b ON a.id = b.id AND a.key <> b.key WHERE length(a.id) > 1),
reach AS (
  SELECT key, key AS other FROM snap
  UNION SELECT reach.key, links.b FROM reach JOIN links ON links.a = reach.other)
SELECT key, min(other) AS person, count(*) AS keys FROM reach GROUP BY key"""
