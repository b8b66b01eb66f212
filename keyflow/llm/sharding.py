"""Cutting a corpus into shards that all have the corpus's mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. A row's fractional
rank - its rank over the size of its source - spreads every source evenly from 0 to 1,
so sorting by it interleaves the sources in proportion, and equal runs of that order
are shards with the same mixture. Row counts differ by one at most.

Ranks are counted in ranges of the sort value: each range is ranked by itself and
starts from the total of the ranges before it, so neither a source with a third of all
rows nor the final order has to pass through one task. Everything is a built-in Spark
expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.sources.logs import table_path

RANGE_BITS = 12


def _ranked(rows: DataFrame, groups: list[str], part: str, order: list[str], rank: str, total: str) -> DataFrame:
    """Add each row's ``rank`` from 0 in its group and the group's ``total``; ``part`` cuts the order into ranges."""
    sizes = rows.groupBy(*groups, part).agg(F.count(F.lit(1)).alias("__n"))
    group = Window.partitionBy(*groups) if groups else Window.partitionBy()
    sizes = sizes.select(*groups, part, F.sum("__n").over(group).alias(total), F.coalesce(F.sum("__n").over(
        group.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy(*groups, part).orderBy(*order)) - 1
    return (rows.withColumn("__place", place).join(sizes, [*groups, part])
            .withColumn(rank, F.col("__before") + F.col("__place")).drop("__before", "__place", part))


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, its place in the shard (from 0, without gaps).

    ``docs`` needs ``doc_id`` and ``source``; a null source is a source of its own. The
    order depends on ``seed``, ``doc_id`` and ``text`` if there is one; rows equal in all
    of these are interchangeable. Columns of ``docs`` named ``shard`` or ``slot`` are replaced. With fewer rows than shards some shards are empty.
    """
    told_apart = ["doc_id", "text"] if "text" in docs.columns else ["doc_id"]
    drawn = docs.withColumns({
        "__hash": F.xxhash64(F.lit(seed), *told_apart), "__source": F.coalesce("source", F.lit("")),
        "__none": F.col("source").isNull()}).withColumn("__part", F.shiftrightunsigned("__hash", 64 - RANGE_BITS))
    ranked = _ranked(drawn, ["__none", "__source"], "__part", ["__hash", "doc_id"], "__rank", "__size")
    spread = ranked.withColumn("__share", (F.col("__rank") + 0.5) / F.col("__size")).withColumn(
        "__part", F.floor(F.col("__share") * (1 << RANGE_BITS)))
    placed = _ranked(spread, [], "__part", ["__share", "__hash", "doc_id"], "__order", "__rows")
    numbered = placed.withColumn("shard", F.expr(f"__order * {shards} div __rows").cast("int"))
    first = F.expr(f"(shard * __rows + {shards - 1}) div {shards}")
    return numbered.withColumn("slot", F.col("__order") - first).drop(
        "__hash", "__source", "__none", "__rank", "__size", "__share", "__order", "__rows")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, with its size in bytes and the CRC-32 of its text.

    ``size`` is the text's UTF-8 length plus 16; a null text counts 0 bytes and has no
    CRC. ``law`` names what is equal across shards: the number of rows. ``grown_shard`` is
    null, as another number of shards deals all rows anew.
    """
    raw = F.encode("text", "UTF-8")
    rows = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"))
    return interleaved_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
