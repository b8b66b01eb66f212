"""Stored tables that newly arrived log records are merged into, idempotently.

A stored table lives in a folder as numbered versions. Its rows are cut into buckets by
key, and a version lists the files of every bucket, so a merge reads and writes only
buckets with keys that changed; the new version refers to the old files of the others.
A version also holds the log positions it covers (per log partition, the next offset to
read) and any further tables the job keeps (for example, the producer sends seen so far).
It is visible once its row is in the ``_versions`` table, which is written last, so a
crashed merge leaves the previous version in force.

Merging reads only records at or after the stored positions. Inside one log
partition offsets rise with append order and append time never decreases, so a
cut by append time is an offset prefix per partition; re-running a merge finds no
new records and leaves the table as it was.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyflow.session import child_names, path_exists, written_once
from keyflow.sources.logs import records_after


@dataclass
class Change:
    """``rows`` to store by the hash ``by`` of their key, in place of what ``buckets`` hold (None: all) or, with ``added``, beside it."""

    rows: DataFrame
    by: Column
    buckets: list[int] | None = None
    added: bool = False


class StoredTable:
    """A versioned table folder with a record-position ledger; plan a bucket for every few hundred MB."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 32):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets
        self.versions = f"{self.folder}/_versions"

    def current_version(self) -> int | None:
        """The newest committed version, None for a table not yet written; an unreadable one raises."""
        if not path_exists(self.spark, self.versions):
            return None
        newest = self.spark.read.schema("version long").parquet(self.versions).agg(F.max("version")).first()[0]
        return None if newest is None else int(newest)

    def _path(self, version: int, part: str) -> str:
        return f"{self.folder}/v={version}/{part}"

    def _files(self, version: int | None) -> dict[str, dict]:
        """Per table its schema and the folders of its buckets."""
        if version is None:
            return {}
        return json.loads(self.spark.read.text(self._path(version, "files"), wholetext=True).first()[0])

    def table(self, part: str = "table", buckets: list[int] | None = None) -> DataFrame:
        """The rows of a table in the given ``buckets``, by default in all."""
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version in {self.folder}")
        stored = self._files(version)[part]
        schema = StructType.fromJson(stored["schema"])
        paths = [path for bucket, held in stored["buckets"].items() if buckets is None or int(bucket) in buckets for path in held]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def bucket(self, by: Column) -> Column:
        """The bucket of a row whose key has the hash ``by``."""
        return F.pmod(by, F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, by: Column) -> list[int]:
        """The buckets that ``rows`` belong to, with ``by`` as in ``Change``."""
        return [r[0] for r in rows.select(self.bucket(by)).distinct().collect()]

    def positions(self) -> dict[int, int]:
        """Per log partition, the first offset not yet merged (a handful of rows, one per partition)."""
        version = self.current_version()
        if version is None:
            return {}
        rows = self.spark.read.parquet(self._path(version, "positions")).collect()
        return {int(r["log_partition"]): int(r["next_offset"]) for r in rows}

    def unmerged(self, log: DataFrame) -> DataFrame:
        """The log records this table has not merged yet."""
        return records_after(log, self.positions())

    def _write(self, change: Change, version: int, part: str, held: dict[str, list[str]]) -> dict[str, list[str]]:
        """Write a change's rows; return the folders of every bucket from then on."""
        path = f"{self._path(version, part)}-{uuid.uuid4().hex}"
        # Rebalanced, a bucket is written by one task if it is small and by several if it is large.
        rows = change.rows.withColumn("bucket", self.bucket(change.by)).hint("rebalance", F.col("bucket"))
        rows.write.partitionBy("bucket").parquet(path)
        now = {b: paths for b, paths in held.items() if change.added or (change.buckets is not None and int(b) not in change.buckets)}
        for name in child_names(self.spark, path):
            if name.startswith("bucket="):
                bucket = name.partition("=")[2]
                now[bucket] = [*now.get(bucket, []), f"{path}/{name}"]
        return now

    def commit(self, changes: dict[str, Change], merged: DataFrame) -> int:
        """Write a new version with ``changes`` to its tables, and positions past the records ``merged``."""
        last = self.current_version()
        version = (last or 0) + 1
        files = self._files(last)
        for part, change in changes.items():
            held = files.get(part, {}).get("buckets", {})
            files[part] = {"schema": change.rows.schema.jsonValue(), "buckets": self._write(change, version, part, held)}
        self.spark.createDataFrame([(json.dumps(files),)], "value string").coalesce(1).write.mode(
            "overwrite").text(self._path(version, "files"))
        old = self.positions()
        new = {int(r["log_partition"]): int(r["next_offset"]) for r in merged.groupBy("log_partition").agg(
            (F.max("log_offset") + 1).alias("next_offset")).collect()}
        for part, start in old.items():
            new[part] = max(new.get(part, start), start)
        rows = [(p, o) for p, o in sorted(new.items())]
        self.spark.createDataFrame(rows, "log_partition int, next_offset long").coalesce(1).write.mode(
            "overwrite").parquet(self._path(version, "positions"))
        self.spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(self.versions)
        return version


def add_counts(stored: DataFrame, delta: DataFrame, key: str, value: str = "count") -> DataFrame:
    """Full outer merge of two count tables by ``key``, adding counts."""
    joined = stored.withColumnRenamed(value, "__old").join(delta.withColumnRenamed(value, "__new"), on=key,
                                                           how="full")
    return joined.select(key, (F.coalesce("__old", F.lit(0)) + F.coalesce("__new", F.lit(0))).cast("long")
                         .alias(value))


def merge_counts(store: StoredTable, part: str, delta: DataFrame, key: str) -> Change:
    """The change that adds the counts of ``delta``, one row per ``key``, to a stored count table."""
    by = F.xxhash64(key)
    if store.current_version() is None:
        return Change(delta, by)
    delta = written_once(delta)
    buckets = store.touched(delta, by)
    return Change(add_counts(store.table(part, buckets), delta, key), by, buckets)
