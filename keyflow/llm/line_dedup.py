"""Removing passages of repeated lines.

Every three consecutive lines form a window, so windows overlap. A window whose hash
occurs more than once in the corpus stays where it occurs first, by document and
position, and goes everywhere else. The lines that the later windows cover are merged
into spans and cut out of their documents. A single common line is never removed on
its own, only as part of a repeated passage.

Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sources.logs import table_path

WINDOW_LINES = 3


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, version, line``: where a window starts that occurs earlier in the corpus.

    ``version`` is a hash of the text, which tells rows with the same ``doc_id`` apart.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n").alias("lines"))
    at = [lambda i, k=k: F.get(F.col("lines"), i + k) for k in range(WINDOW_LINES)]
    count = F.size("lines") - WINDOW_LINES
    hashes = F.transform(F.sequence(F.lit(0), count), lambda i: F.when(
        F.length(F.trim(F.concat(*[line(i) for line in at]))) > 0, F.xxhash64(*[line(i) for line in at])))
    windows = lines.select("doc_id", "version", F.posexplode(F.when(count >= 0, hashes)).alias("line", "window")).filter(
        F.col("window").isNotNull())
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "version", "line")
    firsts = (windows.groupBy("window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
              .filter("times > 1").select("window", "first"))
    return windows.join(firsts, "window").filter(place != F.col("first")).select("doc_id", "version", "line")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of repeated three-line passages cut from ``text``, and ``lines_removed``.

    Texts with fewer than three lines, empty and null ones stay as they are, and so do
    windows of blank lines. A document that is wholly a copy is left with an empty text.
    Rows equal in ``doc_id`` and ``text`` are treated alike. Other columns are kept, but for
    one named ``lines_removed``, which is replaced.
    """
    spans = repeated_windows(docs).groupBy(F.col("doc_id").alias("__doc"), F.col("version").alias("__version")).agg(
        F.array_sort(F.collect_set("line")).alias("__at"))
    at = F.col("__at")
    spans = spans.select(
        "__doc", "__version",
        F.filter(at, lambda p, i: (i == 0) | (p > F.get(at, i - 1) + WINDOW_LINES)).alias("__from"),
        F.transform(F.filter(at, lambda p, i: (i == F.size(at) - 1) | (F.get(at, i + 1) > p + WINDOW_LINES)),
                    lambda p: p + WINDOW_LINES).alias("__to"))
    joined = docs.withColumn("__hash", F.xxhash64("text")).join(
        spans, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.col("__hash") == F.col("__version")), "left")
    split = joined.withColumn("__lines", F.when(F.col("__from").isNotNull(), F.split("text", "\n")))
    lines, begins, ends = F.col("__lines"), F.col("__from"), F.col("__to")
    # What stays lies between the end of one span and the beginning of the next.
    keep_from = F.concat(F.array(F.lit(0)), ends)
    keep_to = F.concat(begins, F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(keep_from, keep_to, lambda a, b: F.slice(lines, a + 1, b - a)))
    removed = F.aggregate(F.zip_with(begins, ends, lambda a, b: b - a), F.lit(0), lambda total, n: total + n)
    return split.withColumns({
        "text": F.when(begins.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        "lines_removed": F.coalesce(removed, F.lit(0)),
    }).drop("__hash", "__doc", "__version", "__from", "__to", "__lines")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated passages: ``doc_id, text, lines_removed``."""
    return drop_repeated_lines(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
