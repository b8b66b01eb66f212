"""Running aggregates per key in log order, safe for hot keys.

A plain ``Window.partitionBy(key).orderBy(order)`` sends all of a key's rows to one
task; when one key holds a large share of a log (a settlement account, a bot
voter, the word "the"), that task holds that share of the data. Here the rows of such
keys are split into stretches of the order first. Their bounds are quantiles of all
rows, so no stretch has more than a task's even share, however a key's rows are spread
in time. The running value inside a stretch is a window over ``(key, stretch)``, the only
step that shuffles whole rows; the value carried in from earlier stretches is a window
over the small table of totals, one row per hot key and stretch.

Supported aggregates are those whose prefix can be combined from pieces: ``sum``,
``count``, ``max`` and ``min`` (``max`` of a struct that starts with the order
columns gives "last value so far").
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from keyflow.session import written_once

_KINDS = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}


def combined(kind: str, one: Column | str, two: Column | str) -> Column:
    """An aggregate over two sets of rows from its values over each; null stands for no rows."""
    if kind in ("sum", "count"):
        return F.coalesce(one, F.lit(0)) + F.coalesce(two, F.lit(0))
    return F.greatest(one, two) if kind == "max" else F.least(one, two)


def _with_stretches(data: DataFrame, keys: Sequence[str], first: str) -> DataFrame:
    """``data`` with ``__stretch``, ascending with the column ``first`` for rows of hot keys and null for others.

    If no key is hot or ``first`` is neither a number nor a time, ``data`` is returned as it is.
    A key is hot if it has more rows than a task's even share. At most one key and one bound per
    task reach the caller. Keys are told apart by a hash; one that shares the hash of a hot key is
    split too, which changes no result.
    """
    if not isinstance(data.schema[first].dataType, (NumericType, TimestampType)):
        return data
    tasks = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = reduce(and_, [F.col(k).isNotNull() for k in keys])
    rows = data.withColumns({"__key": F.when(whole, F.xxhash64(*keys)),
                             "__place": F.coalesce(F.col(first).cast("double"), F.lit(float("-inf")))})
    seen = rows.agg(F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(__key, {tasks}, {10 * tasks})").alias("top"),
                    F.percentile_approx("__place", [i / tasks for i in range(tasks)], 10 * tasks).alias("bounds")).first()
    hot = [key["item"] for key in seen["top"] if key["item"] is not None and key["count"] * tasks > seen["rows"]]
    bounds = sorted({float("-inf"), *(seen["bounds"] or [])})
    if not hot or len(bounds) == 1:
        return data
    split = Bucketizer(splits=[*bounds, float("inf")], inputCol="__place", outputCol="__stretch", handleInvalid="keep")
    placed = rows.withColumn("__place", F.when(F.col("__key").isin(hot), F.col("__place")))
    return split.transform(placed).withColumn("__stretch", F.col("__stretch").cast("int")).drop("__key", "__place")


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, tuple[str, Column]],
    include_current: bool = True,
    reverse: bool = False,
    in_ranges: bool = False,
) -> DataFrame:
    """Add one column per aggregate: its value over the key's rows up to each row.

    ``include_current=False`` aggregates strictly earlier rows only. ``reverse=True``
    aggregates the rows from each row to the end instead (a suffix), e.g. for "time of
    the next record". Hot keys are split only if ``order`` begins with a number or a time. Pass only
    the columns that are needed: all are written once to the shared checkpoint folder, so that ``df`` is computed once.

    With ``in_ranges`` every task returns a range of the keys and their order, sorted, so that
    they can be written in order without another shuffle. It suits a few keys with many rows each.
    """
    keys = list(keys)
    stretch = "__stretch"
    data = _with_stretches(written_once(df), keys, order[0])
    split = stretch in data.columns
    parts = [*keys, stretch] if split else keys
    # Dealt out before the windows' inputs are computed, which can be as large as the rows.
    dealt = data.repartitionByRange(*parts) if in_ranges else data.repartition(*parts)
    order_cols = [F.col(c).desc() if reverse else F.col(c) for c in order]
    end = Window.currentRow if include_current else -1
    inner = Window.partitionBy(*parts).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    inner_cols = {name: f"__in_{i}" for i, name in enumerate(aggregates)}
    carry_cols = {name: f"__c_{i}" for i, name in enumerate(aggregates)}
    out = dealt.select("*", *[_KINDS[kind](value).over(inner).alias(inner_cols[name]) for name, (kind, value) in aggregates.items()])
    if split:
        totals = data.filter(F.col(stretch).isNotNull()).groupBy(*parts).agg(
            *[_KINDS[kind](value).alias(carry_cols[name]) for name, (kind, value) in aggregates.items()])
        before = Window.partitionBy(*keys).orderBy(F.col(stretch).desc() if reverse else stretch).rowsBetween(Window.unboundedPreceding, -1)
        carry = totals.select(*parts, *[(F.sum if kind == "count" else _KINDS[kind])(carry_cols[name]).over(before).alias(carry_cols[name])
                                        for name, (kind, _) in aggregates.items()])
        out = out.join(F.broadcast(carry) if in_ranges else carry, on=parts, how="left")
    for name, (kind, _) in aggregates.items():
        out = out.withColumn(name, combined(kind, inner_cols[name], carry_cols[name] if split else F.lit(None)))
    return out.select(*keys, *[c for c in out.columns if c not in keys]).drop(stretch, *inner_cols.values(), *carry_cols.values())
