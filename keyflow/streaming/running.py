"""Running aggregates that go on from one micro-batch of a stream to the next.

A stateful function per key would get all of a key's rows of a micro-batch in one call,
which a hot key or a long backlog makes too many. Here a micro-batch is an ordinary
table: ``running_aggregates`` splits its hot keys, and what earlier micro-batches add
is one row per key, read from a folder of totals that is compacted as the stream goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.running import combined, running_aggregates
from keyflow.session import written_once
from keyflow.sources.sinks import BatchFolderSink
from keyflow.streaming.common import COMPACT_EVERY, run_until_drained


class RunningTotals:
    """Running aggregates per ``key`` over a stream's micro-batches, with each key's totals in ``folder``.

    With ``include_current=False`` a row gets the aggregates of strictly earlier rows. A
    replayed micro-batch replaces its totals and goes on from those before it.
    """

    def __init__(self, folder: str, key: str, order: Sequence[str], aggregates: dict[str, tuple[str, Column]],
                 include_current: bool = True):
        self.key, self.order, self.aggregates, self.include_current = key, list(order), aggregates, include_current
        self.table = BatchFolderSink(folder, key=[key], compact_every=COMPACT_EVERY)

    def _after(self, name: str) -> Column:
        """An aggregate's value once the row itself counts."""
        kind, value = self.aggregates[name]
        if self.include_current:
            return F.col(name)
        own = F.when(value.isNotNull(), 1).otherwise(0) if kind == "count" else value
        return combined(kind, F.col(name), own)

    def extend(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of a micro-batch with their aggregates, counting all micro-batches before it."""
        rows = running_aggregates(batch, [self.key], self.order, self.aggregates, self.include_current)
        known = self.table.read(batch.sparkSession)
        if known is not None:
            before = known.filter(F.col("batch") < batch_id).groupBy(self.key).agg(
                F.max_by(F.struct(*self.aggregates), "batch").alias("__before"))
            rows = rows.join(before, self.key, "left").withColumns(
                {name: combined(kind, name, f"__before.{name}") for name, (kind, _) in self.aggregates.items()}).drop("__before")
        rows = written_once(rows)
        totals = F.struct(*[self._after(name).alias(name) for name in self.aggregates])
        last = rows.groupBy(self.key).agg(F.max_by(totals, F.struct(*self.order)).alias("last"))
        self.table.write(last.select(self.key, "last.*"), batch_id)
        return rows


def append_running(stream: DataFrame, out_dir: str, key: str, order: Sequence[str],
                   aggregates: dict[str, tuple[str, Column]], result: Callable[[DataFrame], DataFrame],
                   schema: str) -> DataFrame:
    """Add running ``aggregates`` per ``key`` to a stream's rows; return the changelog so far.

    ``result`` makes changelog rows (of ``schema``) from rows with their aggregates. They
    go to ``out_dir/changelog``, and the totals of the keys that a micro-batch touched to
    ``out_dir/totals``. Both are exactly once.
    """
    changelog = BatchFolderSink(f"{out_dir}/changelog", compact_every=COMPACT_EVERY)
    totals = RunningTotals(f"{out_dir}/totals", key, order, aggregates)

    def extend(batch: DataFrame, batch_id: int) -> None:
        changelog.write(result(totals.extend(batch, batch_id)), batch_id)

    run_until_drained(stream.writeStream.foreachBatch(extend), out_dir, "changelog")
    return changelog.read(stream.sparkSession, schema).drop("batch")
