"""Stored tables cut into buckets by key, so that a change rewrites only the buckets it touches.

A version of the table is a list of folders, one per bucket. A change writes new folders
for its buckets and then a new list, which readers see all at once. Replaced folders are
removed right away if this object wrote them; those of earlier runs stay, unread, and
``replaced`` names them for whoever may remove them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import OwnFolders, child_names


class BucketedTable:
    """A table of ``schema`` in ``folder``, bucketed by its column ``key``."""

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: str, buckets: int = 32):
        self.spark, self.folder, self.key, self.schema, self.buckets = spark, folder.rstrip("/"), key, schema, buckets
        self.replaced: list[str] = []
        self._own = OwnFolders()

    @property
    def bucket(self) -> Column:
        """The bucket of a row; a null key has one too."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _version(self) -> tuple[int, dict[int, str]]:
        """Number and folders of the newest version; one row per bucket reaches the caller."""
        versions = [int(name) for name in child_names(self.spark, f"{self.folder}/_versions") if name.isdigit()]
        if not versions:
            return -1, {}
        rows = self.spark.read.parquet(f"{self.folder}/_versions/{max(versions)}").collect()
        return max(versions), {r["bucket"]: r["path"] for r in rows}

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows of the given ``buckets``, by default of all."""
        folders = self._version()[1]
        paths = [path for bucket, path in folders.items() if buckets is None or bucket in set(buckets)]
        return self.spark.read.parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` belong to."""
        return [r[0] for r in rows.select(self.bucket).distinct().collect()]

    def replace(self, rows: DataFrame, buckets: Iterable[int] | None = None) -> None:
        """Put ``rows`` in place of what the given ``buckets`` (by default all) hold."""
        version, folders = self._version()
        gone = {b: path for b, path in folders.items() if buckets is None or b in set(buckets)}
        path = f"{self.folder}/rows-{uuid.uuid4().hex}"
        # Sorted by bucket first, a task writes to few buckets and a large bucket spreads over tasks.
        rows.withColumn("bucket", self.bucket).sort("bucket", self.key).write.partitionBy("bucket").parquet(path)
        written = {int(name.partition("=")[2]): f"{path}/{name}" for name in child_names(self.spark, path) if name.startswith("bucket=")}
        self._own.add(written.values())
        now = {b: p for b, p in folders.items() if b not in gone} | written
        self._own.publish(self.spark.createDataFrame(sorted(now.items()), "bucket int, path string"), f"{self.folder}/_versions/{version + 1}")
        self.replaced += self._own.remove(self.spark, list(gone.values()))
