"""Removing landed copies and producer re-sends.

A landed copy repeats a record at the same ``(log_partition, log_offset)``. A
re-send is a new record (new offset) that a producer sent again with the same
``(producer_id, producer_seq)``; the first one in log order is the transaction,
later ones are dropped. Records without producer fields (legacy senders) are never
re-sends, and equal payloads under different sequence numbers are genuine repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.sources.logs import LOG_ORDER

PRODUCER_ID = ["producer_id", "producer_seq"]


def first_in_log_order(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep the first row in log order of every group of ``by``; rows with a null in ``by`` are dropped.

    Groups are tiny (a send and its re-sends), so the window's per-group sort is
    cheap and no group is hot.
    """
    by = list(by)
    present = F.lit(True)
    for c in by:
        present = present & F.col(c).isNotNull()
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*[F.col(c) for c in LOG_ORDER]))
    return df.filter(present).withColumn("__rank", rank).filter(F.col("__rank") == 1).drop("__rank")


def drop_resends(df: DataFrame) -> DataFrame:
    """One row per log record, re-sends removed (landed copies removed too).

    One scan and one shuffle: rows are grouped by ``(producer_id, producer_seq)``
    when both are set, otherwise by their record id ``(log_partition,
    log_offset)``, and the first row of each group in log order is kept. Grouping by
    send removes a send's copies and re-sends together; grouping the rest by record
    id removes their copies and spreads them evenly (no hot group of null ids). The
    top-1 runs map-side before the shuffle (a partial window group limit).
    """
    has_id = F.col("producer_id").isNotNull() & F.col("producer_seq").isNotNull()
    group = [F.when(has_id, F.lit(1)).otherwise(F.lit(0)).alias("__by_send"),
             F.when(has_id, F.col("producer_id")).otherwise(F.col("log_partition").cast("long")).alias("__g1"),
             F.when(has_id, F.col("producer_seq")).otherwise(F.col("log_offset")).alias("__g2")]
    keyed = df.select("*", *group)
    return first_in_log_order(keyed, ["__by_send", "__g1", "__g2"]).drop("__by_send", "__g1", "__g2")
