"""Bounded-memory summaries: frequent items, distinct counts and quantiles.

Distinct counts use Apache DataSketches HLL and quantiles Spark's
Greenwald-Khanna summary; both merge map-side and never hold raw values. Frequent items
use Misra-Gries summaries built per partition in one pass and merged by summing,
the mergeable-summary construction of Agarwal et al. (PODS 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import shared_dir

_SUMMARY_SCHEMA = "item string, n long, deficit long, total long, is_meta boolean"


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition's items, at most ``capacity`` counters.

    Each Arrow batch is counted exactly (vectorised), merged into the counters, and
    whenever more than ``capacity`` items are held the (capacity+1)-th largest count
    is subtracted from all of them. The subtracted amounts add up to the
    partition's ``deficit``, an upper bound on any item's undercount.
    """
    counts = pd.Series(dtype="int64")
    deficit = 0
    total = 0
    for pdf in batches:
        col = pdf["item"]
        total += len(col)
        counts = counts.add(col.value_counts(dropna=True), fill_value=0).astype("int64")
        if len(counts) > capacity:
            cut = int(counts.nlargest(capacity + 1).iloc[-1])
            counts = counts - cut
            counts = counts[counts > 0]
            deficit += cut
    items = pd.DataFrame({"item": counts.index.astype(object), "n": counts.values.astype("int64")})
    items["deficit"] = 0
    items["total"] = 0
    items["is_meta"] = False
    meta = pd.DataFrame({"item": [None], "n": [0], "deficit": [deficit], "total": [total], "is_meta": [True]})
    yield pd.concat([items, meta], ignore_index=True)


def heavy_hitters(items: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items making up at least ``support`` of all non-null values, with over-estimated counts.

    Guarantees, for N values: every item with count >= support*N is returned; no
    item with count < (support-error)*N is; each ``est_count`` lies in
    ``[count, count + error*N]``. Memory per task is about ``1/error`` counters.
    """
    capacity = math.ceil(1.0 / error)
    summaries = items.select(F.col(column).alias("item")).mapInPandas(
        lambda it: _misra_gries(it, capacity), _SUMMARY_SCHEMA)
    # The summaries (at most about 1/error rows per partition) feed two steps; they
    # are written once to the shared checkpoint folder rather than recomputed.
    shared_dir(items.sparkSession)
    summaries = summaries.checkpoint(eager=True)
    meta = summaries.filter("is_meta").agg(F.sum("deficit").alias("d"), F.sum("total").alias("t")).first()
    deficit, total = int(meta["d"] or 0), int(meta["t"] or 0)
    merged = summaries.filter(~F.col("is_meta")).groupBy("item").agg(F.sum("n").alias("n"))
    est = (F.col("n") + F.lit(deficit)).cast("long")
    return merged.select(F.col("item").alias(column), est.alias("est_count")).filter(
        F.col("est_count") >= F.lit(support * total))


def distinct_estimate(column: str, lg_config_k: int = 16):
    """Distinct-count estimate of ``column`` as an aggregate expression.

    Apache DataSketches HLL with 2^16 buckets: relative standard error about 0.4%,
    a 32 KB mergeable sketch per group, exact for small counts. Its buffer is one
    binary value, so it aggregates map-side without the very wide fixed-width buffer
    (thousands of fields at this precision) that ``approx_count_distinct`` builds.
    """
    # The sketch passes over empty strings, so values are counted with a character in front.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), column), lg_config_k)).cast("long")


def approx_distinct(df: DataFrame, column: str, lg_config_k: int = 16) -> DataFrame:
    return df.agg(distinct_estimate(column, lg_config_k).alias(f"distinct_{column}"))
