"""Helpers for tasks that iterate over sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc

# Approximate maximum size of a batch slice, which bounds the memory needed to process it.
RUN_BYTES = 1024 * 1024


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into zero-copy slices of up to about ``RUN_BYTES`` each."""
    for batch in batches:
        max_rows = _estimate_rows_for_bytes(batch, RUN_BYTES)
        for offset in range(0, len(batch), max_rows):
            yield batch[offset : offset + max_rows]


def split_batches_by_key(
    column: str, batches: Iterable[pa.RecordBatch], max_bytes: int | None = None
) -> Iterator[tuple[Any, pa.RecordBatch]]:
    """Split batches where ``column`` changes or at the size limit, yielding ``(key, slice)`` pairs."""
    for batch in batches:
        runs = pc.run_end_encode(batch[column])
        run_ends = runs.run_ends.to_pylist()
        max_rows = _estimate_rows_for_bytes(batch, max_bytes or RUN_BYTES)
        for key, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            for offset in range(start, end, max_rows):
                yield key, batch[offset : min(offset + max_rows, end)]


def drop_consecutive_duplicates(
    rows: pa.RecordBatch, previous_row: pa.RecordBatch | None
) -> pa.RecordBatch:
    """Drop consecutive duplicates from null-free rows, comparing the first with ``previous_row``."""
    if previous_row is None:
        return pa.concat_batches(
            [rows[:1], drop_consecutive_duplicates(rows[1:], rows[:1])]
        )
    lagged_rows = pa.concat_batches([previous_row, rows])[: len(rows)]
    return rows.filter(
        reduce(pc.or_, map(pc.not_equal, rows.columns, lagged_rows.columns))
    )


def _estimate_rows_for_bytes(batch: pa.RecordBatch, size: int) -> int:
    """Estimate how many rows of the batch fit in ``size`` bytes, with a minimum of one."""
    return len(batch) * size // max(batch.nbytes, 1) + 1
