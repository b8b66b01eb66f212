"""Word counting on a stream of landed text lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.time import utc_day
from keyflow.plans.words import WORD_COUNT_DAILY_SQL, count_words, line_records, tokens_of
from keyflow.session import new_run_dir, write_note
from keyflow.sources.logs import LOG_ORDER, read_log, read_table_stream
from keyflow.sources.sinks import BatchFolderSink, last_batch_rows
from keyflow.streaming.common import COMPACT_EVERY, append_to_folder, drop_copies_stream, log_stream, run_until_drained
from keyflow.streaming.running import append_running


def run_word_count_stream(spark: SparkSession, source: str | DataFrame, out_dir: str, glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep word counts current from the line log in ``source``; return the counts table.

    Null lines go to ``out_dir/rejects``. Per-word counts are a streaming aggregate
    in update mode; every micro-batch's updated rows are published exactly once to
    ``out_dir/updates`` and the current table is each word's last update.
    """
    lines = drop_copies_stream(log_stream(spark, source, "word_lines", glob, max_files_per_trigger))
    append_to_folder(lines.filter(F.col("value").isNull()).select(
        "log_partition", "log_offset", "log_ts", "value", F.lit("null_value").alias("reason")),
        f"{out_dir}/rejects", out_dir, "rejects")
    counts = tokens_of(lines).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))
    sink = BatchFolderSink(f"{out_dir}/updates", key=["word"], compact_every=COMPACT_EVERY)
    run_until_drained(counts.writeStream.outputMode("update").foreachBatch(sink.write), out_dir, "counts")
    return current_counts(sink.read(spark, "word string, count long"), "word")


def current_counts(updates: DataFrame, key: str) -> DataFrame:
    """The last published count of every key."""
    return updates.groupBy(key).agg(F.max_by("count", "batch").alias("count"))


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts maintained by a streaming job over the landed line log."""
    return run_word_count_stream(spark, read_table_stream(spark, data_dir, "word_lines"),
                                 new_run_dir(spark, "word_count_stream"))


def run_word_count_changelog_stream(spark: SparkSession, source: str | DataFrame, out_dir: str, glob: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per token with its word's running count, appended to ``out_dir/changelog``."""
    lines = drop_copies_stream(log_stream(spark, source, "word_lines", glob, max_files_per_trigger))
    return append_running(
        tokens_of(lines).select(*LOG_ORDER, "pos", "token"), out_dir, "token", [*LOG_ORDER, "pos"],
        {"count": ("count", F.lit(1))},
        lambda rows: rows.select("log_partition", "log_offset", "pos", F.col("token").alias("word"), "count"),
        "log_partition int, log_offset long, pos int, word string, count long")


def word_count_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-token word-count changelog produced by a streaming job."""
    return run_word_count_changelog_stream(spark, read_table_stream(spark, data_dir, "word_lines"),
                                           new_run_dir(spark, "word_count_changelog_stream"))


def land_by_day(lines: DataFrame, folder: str) -> None:
    """Store a line log by UTC day in ``folder/lines``, then announce the days in ``folder/days``, the oldest first."""
    spark = lines.sparkSession
    line_records(lines).withColumn("day", utc_day(F.col("log_ts"))).write.partitionBy("day").parquet(f"{folder}/lines")
    for row in spark.read.parquet(f"{folder}/lines").select("day").distinct().orderBy("day").collect():
        write_note(spark, f"{folder}/days/{row['day']}", str(row["day"]))


def run_daily_word_updates(spark: SparkSession, landing: str, out_dir: str, compact_every: int = 0,
                           after_publishing: Callable[[int], None] | None = None) -> tuple[DataFrame, BatchFolderSink]:
    """Keep word counts current with one micro-batch per day that ``land_by_day`` announced.

    A micro-batch publishes every word of its day with its count so far to ``out_dir/updates``.
    Returns ``batch, day, published`` of the days so far, and the updates.
    ``after_publishing`` is called with the number of each micro-batch before it counts as
    done; if it fails, the run stops there and the next one publishes the micro-batch again.
    """
    updates = BatchFolderSink(f"{out_dir}/updates", key=["word"], compact_every=compact_every)
    days = BatchFolderSink(f"{out_dir}/days")
    schema = "word string, count long"

    def publish(notes: DataFrame, batch_id: int) -> None:
        now, day = notes.sparkSession, notes.first()["value"]
        lines = now.read.parquet(f"{landing}/lines").filter(F.col("day") == F.lit(day).cast("date"))
        before = last_batch_rows(updates.read(now, schema).filter(F.col("batch") < batch_id), ["word"])
        counts = count_words(tokens_of(lines)).join(before.select("word", F.col("count").alias("before")), "word", "left")
        updates.write(counts.select("word", (F.col("count") + F.coalesce("before", F.lit(0))).alias("count")), batch_id)
        published = updates.read(now, schema).filter(F.col("batch") == batch_id)
        days.write(published.agg(F.count(F.lit(1)).alias("published")).withColumn("day", F.lit(day).cast("date")), batch_id)
        if after_publishing:
            after_publishing(batch_id)

    notes = spark.readStream.option("maxFilesPerTrigger", 1).text(f"{landing}/days")
    run_until_drained(notes.writeStream.foreachBatch(publish), out_dir, "daily")
    return days.read(spark, "published long, day date"), updates


def rehearse_restart(lines: DataFrame, out_dir: str, crash_at: int = 3) -> DataFrame:
    """Crash the daily word count once between publishing and committing, resume it, and count what readers see.

    ``batch_id, day, emitted_rows``: the updates that readers find for every micro-batch after
    the whole run. A micro-batch published twice would show twice its distinct words. With
    fewer micro-batches the crash hits the last one.
    """
    spark, crashed = lines.sparkSession, []
    land_by_day(lines, f"{out_dir}/landing")
    last = max(spark.read.parquet(f"{out_dir}/landing/lines").select("day").distinct().count() - 1, 0)

    def crash(batch_id: int) -> None:
        if batch_id == min(crash_at, last) and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("rehearsed crash after publishing")

    try:
        run_daily_word_updates(spark, f"{out_dir}/landing", out_dir, after_publishing=crash)
    except StreamingQueryException:
        if not crashed:
            raise
    days, updates = run_daily_word_updates(spark, f"{out_dir}/landing", out_dir, after_publishing=crash)
    seen = updates.read(spark, "word string, count long").groupBy("batch").agg(F.count(F.lit(1)).alias("rows"))
    return days.join(seen, "batch", "left").select(
        F.col("batch").alias("batch_id"), "day", F.coalesce("rows", F.lit(0)).alias("emitted_rows"))


def word_count_stream_restart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that readers find for each daily micro-batch of a word count that crashed and resumed."""
    return rehearse_restart(read_log(spark, data_dir, "word_lines"), new_run_dir(spark, "word_count_stream_restart_audit"))


def run_compacted_word_updates(lines: DataFrame, out_dir: str, compact_every: int = 7) -> DataFrame:
    """Publish daily word updates and compact them as the stream goes on, and once more at its end.

    ``day, published, kept``: how many updates a day published, and how many no later one replaced.
    """
    spark = lines.sparkSession
    land_by_day(lines, f"{out_dir}/landing")
    days, updates = run_daily_word_updates(spark, f"{out_dir}/landing", out_dir, compact_every)
    updates.compact(spark, remove_now=True)
    left = updates.read(spark, "word string, count long").groupBy("batch").agg(F.count(F.lit(1)).alias("rows"))
    return days.join(left, "batch", "left").select("day", "published", F.coalesce("rows", F.lit(0)).alias("kept"))


def word_count_updates_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published and remaining word updates per day, after compaction."""
    return run_compacted_word_updates(read_log(spark, data_dir, "word_lines"), new_run_dir(spark, "word_count_updates_compact"))


# Expected-result SQL (DuckDB, log tables as views).
WORD_COUNT_STREAM_RESTART_AUDIT_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', log_ts) AS DATE) AS day FROM word_lines),
words AS ({WORD_COUNT_DAILY_SQL})
SELECT row_number() OVER (ORDER BY d.day) - 1 AS batch_id, d.day, count(w.word) AS emitted_rows
FROM days d LEFT JOIN words w ON w.day = d.day GROUP BY d.day"""
WORD_COUNT_UPDATES_COMPACT_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', log_ts) AS DATE) AS day FROM word_lines),
words AS (SELECT *, day = max(day) OVER (PARTITION BY word) AS is_last FROM ({WORD_COUNT_DAILY_SQL}))
SELECT d.day, count(w.word) AS published, count(w.word) FILTER (WHERE w.is_last) AS kept
FROM days d LEFT JOIN words w ON w.day = d.day GROUP BY d.day"""
