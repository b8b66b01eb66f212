"""A caller-supplied fold over each key's records in order.

Spark's built-in aggregates cover every order-independent fold (count, sum, max);
this operator is for folds whose step depends on order. Rows are hash-partitioned by key and sorted by (key, order)
inside each partition; ``mapInPandas`` then streams the sorted Arrow batches
through the step function, carrying only the current key's accumulator between
batches. Memory per task is one batch plus one accumulator, however many rows a
key has. A hot key costs time in one task, which is inherent to a sequential fold;
if the caller can merge the states of two neighbouring stretches of rows, the
stretches are folded in tasks of their own instead.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

STRETCH = StructType([StructField("__stretch", IntegerType()), StructField("__state", BinaryType())])


def fold_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    initial: Callable[[], dict[str, Any]],
    step: Callable[[dict[str, Any], dict[str, Any]], dict[str, Any]],
    state_schema: StructType,
    emit_every: bool = False,
    carry: Sequence[str] = (),
    partitions: int | None = None,
    merge: Callable[[dict[str, Any], dict[str, Any]], dict[str, Any]] | None = None,
) -> DataFrame:
    """Fold each key's rows in ``order`` from ``initial()`` with ``step(state, row)``.

    Returns one row per key (``key`` plus the state fields), or with
    ``emit_every=True`` one row per input row holding the state after it, plus the
    row's ``carry`` columns.

    ``merge(earlier, later)`` gives the state of two neighbouring stretches of a key's rows
    that were each folded from ``initial()``. With it a key's rows spread over tasks, and
    only one state per task is brought together. It can't be combined with ``emit_every``.
    """
    if merge is None:
        parts = df.repartition(partitions, key) if partitions else df.repartition(key)
        return _fold_sorted(parts.sortWithinPartitions(key, *order), key, initial, step, state_schema, emit_every, carry)
    if emit_every:
        raise ValueError("merged folds have no state after every row")
    ranges = [key, *order]
    parts = df.repartitionByRange(partitions, *ranges) if partitions else df.repartitionByRange(*ranges)
    # Ranges follow the order, so the number of a task says which stretch it folded.
    stretches = _fold_sorted(parts.sortWithinPartitions(*ranges), key, initial, step, STRETCH, finish=lambda state: {
        "__stretch": TaskContext.get().partitionId(), "__state": pickle.dumps(state)})

    def merged(state: dict[str, Any] | None, stretch: dict[str, Any]) -> dict[str, Any]:
        later = pickle.loads(stretch["__state"])
        return later if state is None else merge(state, later)

    return _fold_sorted(stretches.repartition(key).sortWithinPartitions(key, "__stretch"), key, lambda: None, merged, state_schema)


def _fold_sorted(
    ordered: DataFrame,
    key: str,
    initial: Callable[[], dict[str, Any] | None],
    step: Callable[[dict[str, Any] | None, dict[str, Any]], dict[str, Any]],
    state_schema: StructType,
    emit_every: bool = False,
    carry: Sequence[str] = (),
    finish: Callable[[dict[str, Any]], dict[str, Any]] = lambda state: state,
) -> DataFrame:
    """Fold rows that lie sorted by key and order in their partition; ``finish`` makes the output of a key's last state."""
    carry = list(carry)
    out_schema = StructType([ordered.schema[key]] + [ordered.schema[c] for c in carry] + list(state_schema.fields))
    names = [f.name for f in state_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key: Any = object()
        state: dict[str, Any] | None = None
        done: list[dict[str, Any]] = []
        for pdf in batches:
            out: list[dict[str, Any]] = []
            for row in pdf.to_dict("records"):
                k = row[key]
                if state is None or k != current_key:
                    if state is not None and not emit_every:
                        done.append({key: current_key, **finish(state)})
                    current_key, state = k, initial()
                state = step(state, row)
                if emit_every:
                    out.append({key: k, **{c: row[c] for c in carry}, **state})
            rows = out if emit_every else done
            if rows:
                yield pd.DataFrame(rows, columns=[key, *carry, *names])
            done = []
        if state is not None and not emit_every:
            yield pd.DataFrame([{key: current_key, **finish(state)}], columns=[key, *carry, *names])

    return ordered.mapInPandas(run, out_schema)


def fold_by_key_stream(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    initial: Callable[[], dict[str, Any]],
    step: Callable[[dict[str, Any], dict[str, Any]], dict[str, Any]],
    state_schema: StructType,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The streaming form of ``fold_by_key`` with ``emit_every=True``.

    Each key's accumulator lives in the query's state store; every micro-batch's
    rows of a key are sorted by ``order`` and folded on from the stored
    accumulator, emitting the state after each row (append mode). Rows must arrive
    in order across micro-batches, as a log read from its start does.
    """
    carry = list(carry)
    names = [f.name for f in state_schema.fields]
    out_schema = StructType([df.schema[key]] + [df.schema[c] for c in carry] + list(state_schema.fields))

    def run(group: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        acc = dict(zip(names, state.get)) if state.exists else initial()
        rows = pd.concat(list(batches), ignore_index=True).sort_values(list(order))
        out = []
        for row in rows.to_dict("records"):
            acc = step(acc, row)
            out.append({key: group[0], **{c: row[c] for c in carry}, **acc})
        if out:
            state.update(tuple(acc[n] for n in names))
        yield pd.DataFrame(out, columns=[key, *carry, *names])

    return df.groupBy(key).applyInPandasWithState(run, out_schema, state_schema, "append", "NoTimeout")
