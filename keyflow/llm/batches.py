"""Rows of Python values as Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

BATCH_BYTES = 16 << 20
ROW_BYTES = 200


def record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` as record batches of about ``BATCH_BYTES``; the last column is taken to hold most of the bytes."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        size += ROW_BYTES + (len(row[-1]) if isinstance(row[-1], (bytes, str)) else 0)
        if size >= BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()
