"""Shared pieces of the streaming jobs.

Sources are folders that landed log files keep arriving in, read from the first
file on, or any streaming DataFrame. Every job keeps its state under ``<out_dir>/_checkpoints/<query>``;
running the same job again with the same ``out_dir`` resumes where it stopped.
Jobs run with ``trigger(availableNow=True)``: they process everything present and
stop, which is how a scheduled job drains a log; a long-running deployment can
pass a processing-time trigger instead.

Landed copies are dropped by remembering every record's log position. Log partitions
land at their own pace and one may lag far behind, so neither a record's time nor a
watermark can tell a late record from a copy. The positions stay in the checkpoint's
state store, two numbers per record; use the RocksDB provider for large logs.

The stateful functions receive one key's rows of one micro-batch; they sort them
into log order and carry the key's state across batches. A key's rows in one
micro-batch are bounded by the trigger size (``maxFilesPerTrigger``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyflow.sources.logs import RECORD_ID, read_log_stream


# After how many micro-batches published updates are put together in fewer files.
COMPACT_EVERY = 32


def log_stream(spark: SparkSession, source: str | DataFrame, table: str, glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A log as a stream: the landed files of the folder ``source``, from the earliest one, with the declared schema.

    A streaming DataFrame with the log's columns, such as a parsed topic, is used as it is.
    """
    if isinstance(source, DataFrame):
        return source
    return read_log_stream(spark, source, table, max_files_per_trigger=max_files_per_trigger, glob=glob)


def drop_copies_stream(df: DataFrame) -> DataFrame:
    """Every log record of a stream once, however late it or its copies land."""
    return df.dropDuplicates(RECORD_ID)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries first started inside keep their state in RocksDB, so it need not fit in the executors' heap.

    A resumed query keeps the state store that it began with, and a store other than
    Spark's in-memory default that the session names is left as it is.
    """
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    if before.endswith(".HDFSBackedStateStoreProvider"):
        spark.conf.set(name, before.replace("HDFSBacked", "RocksDB"))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/_checkpoints/{name}"


def start(writer: DataStreamWriter, out_dir: str, name: str, every: str = "10 seconds") -> StreamingQuery:
    """Start a query that goes on until it is stopped, with a micro-batch at most ``every`` so often."""
    return writer.option("checkpointLocation", checkpoint(out_dir, name)).trigger(processingTime=every).start()


def run_until_drained(writer: DataStreamWriter, out_dir: str, name: str,
                      trigger: Callable[[DataStreamWriter], DataStreamWriter] | None = None) -> StreamingQuery:
    """Start a query with its checkpoint under ``out_dir``, process all available input, and wait."""
    writer = writer.option("checkpointLocation", checkpoint(out_dir, name))
    writer = trigger(writer) if trigger else writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def append_to_folder(df: DataFrame, folder: str, out_dir: str, name: str, split_by: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder, with a folder in it per value of ``split_by``.

    The file sink's log makes this exactly once.
    """
    writer = df.writeStream.outputMode("append").format("parquet").option("path", folder)
    return run_until_drained(writer.partitionBy(split_by) if split_by else writer, out_dir, name)
