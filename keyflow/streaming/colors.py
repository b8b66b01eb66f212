"""Favourite colour on a stream: per-user retraction, per-colour counts and changelog.

Stage 1 parses vote lines and stages accepted votes keyed by user in a folder
(rejects go to a quarantine folder). Stage 2 keeps each user's last vote in a folder
and turns every accepted vote into moves: the old colour falls (step 0) and the new
one rises (step 1, by 0 on a repeated vote). The counts query sums the moves per
colour; the changelog query adds each colour's running count to every fall and rise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from keyflow.plans.colors import accepted_votes, classified_votes, colour_moves, colour_updates, last_vote, rejected_votes
from keyflow.session import new_run_dir
from keyflow.sources.logs import LOG_ORDER, read_table_stream
from keyflow.sources.sinks import BatchFolderSink
from keyflow.streaming.common import COMPACT_EVERY, append_to_folder, drop_copies_stream, log_stream, run_until_drained
from keyflow.streaming.running import RunningTotals
from keyflow.streaming.words import current_counts

STAGED_SCHEMA = StructType([StructField("log_partition", IntegerType()), StructField("log_offset", LongType()),
                            StructField("log_ts", TimestampType()), StructField("user", StringType()),
                            StructField("colour", StringType())])


def stage_votes(spark: SparkSession, source: str | DataFrame, out_dir: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> str:
    """Stage 1: accepted votes to ``out_dir/staged`` (keyed by user), rejects to ``out_dir/rejects``."""
    records = classified_votes(drop_copies_stream(log_stream(spark, source, "color_votes", glob,
                                                             max_files_per_trigger)))
    append_to_folder(rejected_votes(records), f"{out_dir}/rejects", out_dir, "rejects")
    append_to_folder(accepted_votes(records), f"{out_dir}/staged", out_dir, "staged")
    return f"{out_dir}/staged"


def follow_moves(spark: SparkSession, staged: str, out_dir: str, name: str, use: Callable[[DataFrame, int], None]) -> None:
    """Stage 2: give ``use`` what every micro-batch of staged votes changes in the colour counts.

    Each user's last vote is kept in ``out_dir/users``. A micro-batch is an ordinary table, so
    one user's votes spread over tasks.
    """
    users = RunningTotals(f"{out_dir}/users", "user", LOG_ORDER, last_vote(), include_current=False)

    def follow(batch: DataFrame, batch_id: int) -> None:
        use(colour_moves(users.extend(batch, batch_id).withColumn("prev", F.col("last_vote.colour"))), batch_id)

    votes = spark.readStream.schema(STAGED_SCHEMA).parquet(staged)
    run_until_drained(votes.writeStream.foreachBatch(follow), out_dir, name)


def run_favourite_color_stream(spark: SparkSession, source: str | DataFrame, out_dir: str, glob: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep colour counts current; updates are published exactly once to ``out_dir/updates``."""
    staged = stage_votes(spark, source, out_dir, glob, max_files_per_trigger)
    counts = RunningTotals(f"{out_dir}/updates", "colour", ["colour"], {"count": ("sum", F.col("delta"))})

    def add(moves: DataFrame, batch_id: int) -> None:
        counts.extend(moves.groupBy("colour").agg(F.sum("delta").alias("delta")), batch_id)

    follow_moves(spark, staged, out_dir, "counts", add)
    return current_counts(counts.table.read(spark, "colour string, count long"), "colour")


def favourite_color_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour counts maintained by the streaming job over the landed vote log."""
    return run_favourite_color_stream(spark, read_table_stream(spark, data_dir, "color_votes"),
                                      new_run_dir(spark, "favourite_color_stream"))


def run_favourite_color_changelog_stream(spark: SparkSession, source: str | DataFrame, out_dir: str, glob: str | None = None,
                                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Every fall and rise of the colour counts, appended to ``out_dir/changelog``."""
    staged = stage_votes(spark, source, out_dir, glob, max_files_per_trigger)
    counts = RunningTotals(f"{out_dir}/totals", "colour", [*LOG_ORDER, "step"], {"count": ("sum", F.col("delta"))})
    changelog = BatchFolderSink(f"{out_dir}/changelog", compact_every=COMPACT_EVERY)

    def extend(moves: DataFrame, batch_id: int) -> None:
        changelog.write(colour_updates(counts.extend(moves, batch_id)), batch_id)

    follow_moves(spark, staged, out_dir, "changelog", extend)
    return changelog.read(spark, "log_partition int, log_offset long, step int, colour string, count long").drop("batch")


def favourite_color_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The colour-count changelog produced by the two-stage streaming job."""
    return run_favourite_color_changelog_stream(spark, read_table_stream(spark, data_dir, "color_votes"),
                                                new_run_dir(spark, "favourite_color_changelog_stream"))
