"""The enrichment job as a stream: purchases joined to a profile table that keeps changing.

Both logs are read by one query. A purchase is published with the profile in force when it
was appended, as far as profile changes have landed. When a change lands late, the
purchases that it concerns are published again, and readers take the last row of each. So
the result is the same however the logs are cut into micro-batches.

What has landed is kept in files sorted by a bucket of the user. A micro-batch reads the
buckets of its own users only, and of earlier purchases only those appended after the
oldest new profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans.enrichment import enriched_value, profile_as_of
from keyflow.session import new_run_dir, written_once
from keyflow.sources.logs import RECORD_ID, TEXT_LOG_SCHEMA, read_table_stream
from keyflow.sources.sinks import BatchFolderSink, last_batch_rows
from keyflow.streaming.common import COMPACT_EVERY, log_stream, run_until_drained

BUCKETS = 16
_COLUMNS = TEXT_LOG_SCHEMA.fieldNames()
_STORED = "log_partition int, log_offset long, log_ts timestamp, key string, value string, bucket int"
_OUTPUT = "log_partition int, log_offset long, key string, value string"


def _in_buckets(rows: DataFrame) -> Column:
    """A condition on the buckets that ``rows`` lie in; at most ``BUCKETS`` numbers reach the caller."""
    return F.col("bucket").isin([r[0] for r in rows.select("bucket").distinct().collect()])


def run_purchase_enrichment_stream(spark: SparkSession, source: str | DataFrame, out_dir: str,
                                   purchase_glob: str | None = None, profile_glob: str | None = None,
                                   max_files_per_trigger: int | None = None,
                                   profile_source: str | DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Enrich purchases as they arrive; return the (left, inner) outputs.

    ``out_dir/left`` and ``out_dir/inner`` hold what was published, corrections included. A
    purchase that leaves the inner output, as a late delete took its profile, gets a row with
    a null value there.
    """
    profile_source = source if profile_source is None else profile_source
    streams = [(log_stream(spark, profile_source, "profile_log", profile_glob, max_files_per_trigger), "profile"),
               (log_stream(spark, source, "purchase_log", purchase_glob, max_files_per_trigger), "purchase")]
    bucket = F.pmod(F.xxhash64("key"), F.lit(BUCKETS)).cast("int").alias("bucket")
    changes, buys = (s.select(*_COLUMNS, bucket, F.lit(log).alias("log")).filter("key is not null") for s, log in streams)
    records = changes.union(buys.filter("value is not null")).dropDuplicates(["log", *RECORD_ID])
    profiles, purchases = (BatchFolderSink(f"{out_dir}/{name}", compact_every=COMPACT_EVERY, sorted_by="bucket")
                           for name in ("profiles", "purchases"))
    left, inner = (BatchFolderSink(f"{out_dir}/{name}", key=RECORD_ID, compact_every=COMPACT_EVERY) for name in ("left", "inner"))

    def enrich(batch: DataFrame, batch_id: int) -> None:
        batch = written_once(batch)
        now, columns = batch.sparkSession, [*_COLUMNS, "bucket"]
        changed, bought = (batch.filter(F.col("log") == log).select(*columns) for log in ("profile", "purchase"))
        since = changed.groupBy(F.col("key").alias("user")).agg(F.min("log_ts").alias("since"))
        oldest = changed.agg(F.min("log_ts")).first()[0]
        again = purchases.read(now, _STORED).filter((F.col("batch") < batch_id) & (F.col("log_ts") >= F.lit(oldest)) & _in_buckets(changed))
        again = written_once(again.join(since, (F.col("key") == F.col("user")) & (F.col("log_ts") >= F.col("since")), "left_semi")
                             .select(*columns))
        concerned = bought.union(again)
        known = profiles.read(now, _STORED).filter((F.col("batch") < batch_id) & _in_buckets(concerned)).select(*columns)
        # New profiles needn't be narrowed down to the users concerned: that would shuffle them once more.
        known = known.join(concerned.select("key").distinct(), "key", "left_semi").select(*columns).union(changed)
        out = written_once(profile_as_of(concerned, known).select(
            *RECORD_ID, "key", "profile", enriched_value(F.col("value"), F.col("profile")).alias("value")))
        left.write(out.drop("profile"), batch_id)
        gone = out.filter("profile is null").join(again, RECORD_ID, "left_semi").withColumn("value", F.lit(None).cast("string"))
        inner.write(out.filter("profile is not null").union(gone).drop("profile"), batch_id)
        profiles.write(changed, batch_id)
        purchases.write(bought, batch_id)

    run_until_drained(records.writeStream.foreachBatch(enrich), out_dir, "enrich")
    latest = [last_batch_rows(sink.read(spark, _OUTPUT), RECORD_ID).drop("batch") for sink in (left, inner)]
    return latest[0], latest[1].filter("value is not null")


def purchase_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left output of the streaming enrichment job over the landed logs."""
    left, _ = run_purchase_enrichment_stream(spark, read_table_stream(spark, data_dir, "purchase_log"),
                                             new_run_dir(spark, "purchase_enrichment_stream"),
                                             profile_source=read_table_stream(spark, data_dir, "profile_log"))
    return left
