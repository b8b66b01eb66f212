"""Moving a keyed log to another number of partitions without breaking any key's order.

Producers choose a record's partition by a hash of its key, so after a change of the number of
partitions a key's new records would land apart from its old ones. Here the old records are
placed where producers send the key from now on, and numbered anew in log order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.binary import murmur2
from keyflow.operators.running import running_aggregates
from keyflow.session import new_run_dir
from keyflow.sources.logs import LOG_ORDER, drop_copies, read_log

MOVED_COLUMNS = ["new_partition", "new_offset", "log_partition", "log_offset", "log_ts", "key", "value", "producer_id", "producer_seq"]


def producer_partition(key: Column, partitions: int) -> Column:
    """The partition that producers choose for a key; null for a null key."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")


def run_log_repartition(log: DataFrame, partitions: int, out_dir: str) -> DataFrame:
    """Write every record of ``log`` to ``out_dir/new_partition=<n>``, in the order of its new offset.

    A record without a key stays with the others of its old partition. Offsets come from a
    running count, so a partition that a hot key fills is numbered by many tasks.
    """
    target = F.coalesce(producer_partition(F.col("key"), partitions), F.pmod("log_partition", F.lit(partitions)).cast("int"))
    placed = drop_copies(log).withColumn("new_partition", target)
    numbered = running_aggregates(placed, ["new_partition"], LOG_ORDER, {"place": ("count", F.lit(1))}, in_ranges=True)
    moved = numbered.withColumn("new_offset", F.col("place") - 1).select(*MOVED_COLUMNS)
    # Every task has one sorted range of the new log, so a file holds one stretch of a partition's offsets.
    moved.write.partitionBy("new_partition").parquet(out_dir)
    return log.sparkSession.read.schema(moved.schema).parquet(out_dir).select(*MOVED_COLUMNS)


def transaction_log_repartition(spark: SparkSession, data_dir: str, partitions: int = 12) -> DataFrame:
    """The transaction log in more partitions: each record's old and new position."""
    return run_log_repartition(read_log(spark, data_dir, "bank_txns"), partitions, new_run_dir(spark, "transaction_log_repartition"))
