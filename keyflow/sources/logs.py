"""Reading file-landed copies of keyed logs.

Each log table holds one row per log record as an at-least-once copier saw it:
``log_partition``, ``log_offset`` and ``log_ts`` locate the record, ``key`` and
``value`` are the producer's UTF-8 text. Some logs also carry the sender's
``producer_id`` and ``producer_seq``. Rows sharing ``(log_partition, log_offset)``
are copies of one record and are always equal.

Log order is ``(log_ts, log_partition, log_offset)``; inside one partition it is
offset order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from keyflow.session import is_folder

RECORD_ID = ["log_partition", "log_offset"]
LOG_ORDER = ["log_ts", "log_partition", "log_offset"]

_BASE_FIELDS = [
    StructField("log_partition", IntegerType()),
    StructField("log_offset", LongType()),
    StructField("log_ts", TimestampType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
]
_PRODUCER_FIELDS = [StructField("producer_id", LongType()), StructField("producer_seq", LongType())]

TEXT_LOG_SCHEMA = StructType(_BASE_FIELDS)
PRODUCER_LOG_SCHEMA = StructType(_BASE_FIELDS + _PRODUCER_FIELDS)

LOG_SCHEMAS = {
    "word_lines": TEXT_LOG_SCHEMA,
    "color_votes": TEXT_LOG_SCHEMA,
    "bank_txns": PRODUCER_LOG_SCHEMA,
    "profile_log": PRODUCER_LOG_SCHEMA,
    "purchase_log": PRODUCER_LOG_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_log(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one landed log table with its declared schema (no inference)."""
    return spark.read.schema(LOG_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_log_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None,
                    glob: str | None = None) -> DataFrame:
    """Read a folder that landed log files keep arriving in, as a stream from its first file."""
    reader = spark.readStream.schema(LOG_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One landed log table as a stream, whether it is a single file or a folder of files."""
    path = table_path(data_dir, table)
    if is_folder(spark, path):
        return read_log_stream(spark, path, table)
    return read_log_stream(spark, data_dir, table, glob=f"{table}.parquet")


def drop_copies(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per log record, keeping ``columns`` (the record id is always kept).

    Copies are equal rows, so a distinct over the projection is exact; it plans as a
    hash aggregate with a map-side partial step and no sort.
    """
    cols = list(dict.fromkeys(RECORD_ID + (columns if columns is not None else df.columns)))
    return df.select(*cols).distinct()


def records_after(df: DataFrame, start_offsets: dict[int, int]) -> DataFrame:
    """Rows of records at or after the given start offset of their partition.

    Partitions without an entry are read from the start. The condition is a plain
    predicate on ``log_partition`` and ``log_offset`` so it reaches the Parquet scan
    and skips row groups by their offset statistics.
    """
    if not start_offsets:
        return df
    known = list(start_offsets)
    cond = ~F.col("log_partition").isin(known)
    for part, start in start_offsets.items():
        cond = cond | ((F.col("log_partition") == F.lit(int(part))) & (F.col("log_offset") >= F.lit(int(start))))
    return df.filter(cond)


def stop_at_rejects(records: DataFrame, reason: str = "reason") -> DataFrame:
    """``records`` that fail the job at the first row with a ``reason``, naming its position, instead of quarantining it."""
    bad = F.raise_error(F.concat(F.lit("bad record ("), F.col(reason), F.lit(") at partition "), F.col("log_partition").cast("string"),
                                 F.lit(" offset "), F.col("log_offset").cast("string")))
    return records.withColumn(reason, F.when(F.col(reason).isNotNull(), bad.cast("string")))
