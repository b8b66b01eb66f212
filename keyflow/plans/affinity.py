"""Which products the same users buy, and how much more often than by chance.

A buyer of k products gives k * (k - 1) / 2 pairs, so a few buyers with very many products
would keep a few tasks busy for long. Their products are therefore cut into blocks, and every
two blocks of a buyer make their pairs apart from the others. Pairs are counted before they are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import new_run_dir, written_once
from keyflow.sources.logs import drop_copies, read_log
from keyflow.sources.sinks import write_table

# A product's name, one space and a quantity in parentheses.
PURCHASE_SHAPE = r"(?s)\A(.+) \([0-9]+\)\z"


def purchased_product(value: Column) -> Column:
    """The product named by a purchase's text; null if the text has another shape."""
    return F.when(value.rlike(PURCHASE_SHAPE), F.regexp_extract(value, PURCHASE_SHAPE, 1))


def product_pairs(baskets: DataFrame, block: int = 64) -> DataFrame:
    """``product_a, product_b, buyers_both`` from distinct rows of ``buyer, product``, each pair in one order.

    One row holds two blocks of about ``block`` products at most, however many a buyer has.
    """
    large = baskets.groupBy("buyer").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).filter("blocks > 1")
    placed = baskets.join(large, "buyer", "left").fillna(1, ["blocks"]).withColumn(
        "mine", F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("mine", "other"), F.greatest("mine", "other")
    cells = placed.groupBy("buyer", low.alias("low"), high.alias("high")).agg(
        F.collect_list(F.when(F.col("mine") == low, F.col("product"))).alias("ones"),
        F.collect_list(F.when(F.col("mine") == high, F.col("product"))).alias("twos"))
    pairs = cells.select("low", "high", "twos", F.explode("ones").alias("one")).select(
        "low", "high", "one", F.explode("twos").alias("two")).filter("low < high or one < two")
    return pairs.groupBy(F.least("one", "two").alias("product_a"), F.greatest("one", "two").alias("product_b")).agg(
        F.count(F.lit(1)).alias("buyers_both"))


def affinity(baskets: DataFrame) -> DataFrame:
    """Pairs of products with a common buyer; ``lift`` is 1 where buyers choose both as often as by chance."""
    buyers = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = baskets.agg(F.count_distinct("buyer")).scalar()
    return product_pairs(baskets).join(
        buyers.select(F.col("product").alias("product_a"), F.col("buyers").alias("buyers_a")), "product_a").join(
        buyers.select(F.col("product").alias("product_b"), F.col("buyers").alias("buyers_b")), "product_b").select(
        "product_a", "product_b", "buyers_a", "buyers_b", "buyers_both",
        (F.col("buyers_both").cast("double") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"))


def run_product_affinity(log: DataFrame, out_dir: str) -> DataFrame:
    """The affinity job: purchases that name no product to ``out_dir/rejects``, pairs to ``out_dir/pairs``."""
    named = log.filter("key is not null and value is not null").withColumn("product", purchased_product(F.col("value")))
    rejects = drop_copies(named.filter("product is null"), ["log_ts", "key", "value"])
    write_table(rejects.withColumn("reason", F.lit("bad_purchase")), f"{out_dir}/rejects")
    # A landed copy names the same buyer and product, so it needs no removal of its own.
    baskets = written_once(named.filter("product is not null").select(F.col("key").alias("buyer"), "product").distinct())
    return write_table(affinity(baskets), f"{out_dir}/pairs")


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought by the same users, with the lift over chance."""
    return run_product_affinity(read_log(spark, data_dir, "purchase_log"), new_run_dir(spark, "product_affinity"))


# Expected-result SQL (DuckDB, log tables as views).
PRODUCT_AFFINITY_SQL = r"""
WITH named AS (
  SELECT DISTINCT key AS buyer, regexp_extract(value, '(?s)\A(.+) \([0-9]+\)\z', 1) AS product FROM purchase_log
  WHERE key IS NOT NULL AND regexp_matches(value, '(?s)\A(.+) \([0-9]+\)\z')),
buyers AS (SELECT product, count(*) AS n FROM named GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS buyers_both
  FROM named a JOIN named b ON a.buyer = b.buyer AND a.product < b.product GROUP BY 1, 2)
SELECT product_a, product_b, a.n AS buyers_a, b.n AS buyers_b, buyers_both,
       buyers_both::DOUBLE * (SELECT count(DISTINCT buyer) FROM named) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN buyers a ON a.product = product_a JOIN buyers b ON b.product = product_b"""
