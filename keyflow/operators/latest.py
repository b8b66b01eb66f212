"""Latest-value tables read from a keyed log.

"Latest" means last in log order, not greatest timestamp inside the payload. A
null value is a tombstone: the latest record is chosen first and tombstones are
dropped second, otherwise a deleted key would come back with an older value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.sources.logs import LOG_ORDER


def latest_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   order: Sequence[str] = LOG_ORDER, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key: ``columns`` taken from the key's last row in ``order``.

    Uses ``max_by`` over a struct, which aggregates map-side before the shuffle, so a
    key holding a large share of the rows is reduced in every task rather than
    gathered into one. ``extra`` are further aggregate columns for the same pass.
    """
    keys = list(keys)
    payload = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*[F.col(c) for c in order])
    agg = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("__last"), *extra)
    extra_names = [c for c in agg.columns if c not in keys and c != "__last"]
    return agg.select(*keys, *[F.col("__last")[c].alias(c) for c in columns], *extra_names)
