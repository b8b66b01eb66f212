"""Writing result tables, quarantine folders and exactly-once micro-batch output."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyflow.session import OwnFolders, child_names


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back.

    Reading back cuts the lineage: later steps start from the stored files instead
    of recomputing the plan, and survive the loss of executors that held shuffles.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_split(df: DataFrame, path: str, rejected: Column) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` once, accepted and ``rejected`` rows in folders of their own; return both read back.

    The folders are ``path/outcome=accepted`` and ``path/outcome=rejected``.
    """
    outcome = F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted"))
    df.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
    stored = df.sparkSession.read.schema(StructType([*df.schema.fields, StructField("outcome", StringType())])).parquet(path)
    accepted, refused = (stored.filter(F.col("outcome") == name).drop("outcome") for name in ("accepted", "rejected"))
    return accepted, refused


class BatchFolderSink:
    """Exactly-once output of a streaming query's micro-batches to a folder.

    Use ``write`` from ``foreachBatch``. Each attempt of batch ``N`` writes to its own
    ``batch=N/attempt=<id>`` folder, then appends one row to a table of commits.
    A replay after a crash writes a new attempt; readers take the last committed
    attempt of every batch and never see a half-written one. The folder belongs to
    one checkpoint, since a new checkpoint restarts batch ids at 0.

    With ``compact_every``, the finished batches are put together after every so many, so
    readers open few files however long the stream has run. If the table has a ``key``, a
    row replaces earlier ones with the same key, and compaction drops those. It writes new
    files and then a new generation of the commits, which readers see all at once. Files
    that were replaced are removed one compaction later, so that readers can finish, and
    only by the run that wrote them. Files ``sorted_by`` a column are skipped by filters on it.
    """

    def __init__(self, folder: str, key: Sequence[str] = (), compact_every: int = 0, sorted_by: str | None = None):
        self.folder, self.key, self.compact_every, self.sorted_by = folder.rstrip("/"), list(key), compact_every, sorted_by
        self._generation, self._own, self._replaced = 0, OwnFolders(), []

    @property
    def commits(self) -> str:
        """The table of commits of the generation read or written last."""
        return f"{self.folder}/_commits/{self._generation}"

    def _find_generation(self, spark: SparkSession) -> bool:
        """Look up the newest generation of commits, which another run may have written; False if there is none."""
        names = [int(name) for name in child_names(spark, f"{self.folder}/_commits") if name.isdigit()]
        self._generation = max(names, default=0)
        return bool(names)

    def _committed(self, spark: SparkSession) -> list[tuple[int, str]]:
        """Batch and folder of what readers see: the last attempt of every batch since the last compaction."""
        if not self._find_generation(spark):
            return []
        last = spark.read.parquet(self.commits).groupBy("batch").agg(F.max_by("path", "committed_at").alias("path"))
        return sorted((r["batch"], r["path"]) for r in last.collect())

    def _commit_rows(self, spark: SparkSession, folders: list[tuple[int, str]]) -> DataFrame:
        return spark.createDataFrame(folders, "batch long, path string").withColumn("committed_at", F.current_timestamp())

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sort(self.sorted_by) if self.sorted_by else rows

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Publish ``df`` as the rows of a micro-batch, in place of an earlier attempt."""
        spark = df.sparkSession
        if self.compact_every and batch_id and batch_id % self.compact_every == 0:
            self.compact(spark, batch_id - 1)
        self._find_generation(spark)
        path = f"{self.folder}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        self._own.write(self._sorted(df.withColumn("batch", F.lit(batch_id).cast("long"))), path)
        self._commit_rows(spark, [(batch_id, path)]).coalesce(1).write.mode("append").parquet(self.commits)

    def compact(self, spark: SparkSession, upto: int | None = None, remove_now: bool = False) -> None:
        """Put batches up to ``upto`` (default: all) together; a batch that may be replayed must come after it.

        ``remove_now`` removes replaced files without waiting for readers that are still at them.
        """
        folders = self._committed(spark)
        # Without a key nothing is ever replaced, so what was put together before can stay as it is.
        old = [f for f in folders if (upto is None or f[0] <= upto) and (self.key or "/batch=" in f[1])]
        if len(old) > 1:
            rows = spark.read.parquet(*[path for _, path in old])
            if self.key:
                rows = last_batch_rows(rows, self.key)
            path = self._own.write(self._sorted(rows), f"{self.folder}/compacted={old[-1][0]}/attempt={uuid.uuid4().hex}")
            kept = [f for f in folders if f not in old]
            self._own.publish(self._commit_rows(spark, [(old[-1][0], path), *kept]), f"{self.folder}/_commits/{self._generation + 1}")
            self._own.remove(spark, self._replaced)
            self._replaced = [path for _, path in old]
            self._generation += 1
        if remove_now:
            self._own.remove(spark, self._replaced)
            self._replaced = []

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame | None:
        """All committed rows, with a ``batch`` column.

        When nothing was committed yet: an empty table of ``schema`` (plus ``batch``)
        if one is given, else None.
        """
        folders = self._committed(spark)
        if not folders:
            return None if schema is None else spark.createDataFrame([], f"{schema}, batch long")
        return spark.read.parquet(*[path for _, path in folders])


def last_batch_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Of rows with the same ``key`` the one of the last micro-batch; a micro-batch has one at most."""
    rest = [c for c in rows.columns if c not in key]
    last = rows.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch").alias("__last"))
    return last.select(*[F.col(c) if c in key else F.col(f"__last.{c}") for c in rows.columns])
