"""Shuffle rows as compressed Arrow batches.

Spark's shuffle format is row-based and uses eight bytes even for a boolean. Columnar data
compresses far better, so rows with the same target partition are packed into an Arrow batch,
called a *bundle*.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from varloom.functions.batches import slice_batches, split_batches_by_key

# Bytes that a map task buffers before flushing, and the approximate maximum bytes per bundle.
BUFFER_BYTES = 4 * 1024 * 1024
BUNDLE_BYTES = 64 * 1024

# Spark sizes Arrow batches by row count, so all of a task's bundles could end up in one batch.
# Splitting them into slices of this size after the shuffle limits a batch to a few megabytes.
SLICE_BYTES = 256

_CODEC = "zstd"


def repartition_bundled(df: DataFrame, num_partitions: int) -> DataFrame:
    """Shuffle each row to the partition id in ``task`` and return the other columns as nullable."""
    # Use positional names, since Python UDFs cannot take columns whose names need quoting.
    names = (
        name if name == "task" else f"_{index}" for index, name in enumerate(df.columns)
    )
    renamed = df.toDF(*names)
    bundles = renamed.mapInArrow(
        _bundle_batches, "task int, size bigint, bundle binary"
    )
    return (
        _slice_bundles(bundles.repartitionById(num_partitions, "task"))
        .mapInArrow(_unbundle, renamed.drop("task").schema.toNullable())
        .toDF(*df.drop("task").columns)
    )


def _bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield _build_bundles(pa.concat_batches(buffer))
            buffer, buffered_bytes = [], 0
    if any(map(len, buffer)):
        yield _build_bundles(pa.concat_batches(buffer))


def _build_bundles(rows: pa.RecordBatch) -> pa.RecordBatch:
    partition_ids, sizes, bundles = [], [], []
    for partition_id, batch in split_batches_by_key(
        "task", [rows.sort_by("task")], BUNDLE_BYTES
    ):
        batch = batch.drop_columns("task")
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write_batch(batch)
        partition_ids.append(partition_id)
        sizes.append(sink.tell())
        bundles.append(pa.compress(sink.getvalue(), _CODEC, asbytes=True))
    return pa.record_batch(
        {"task": pa.array(partition_ids, pa.int32()), "size": sizes, "bundle": bundles}
    )


def _slice_bundles(bundles: DataFrame) -> DataFrame:
    """Split each bundle into consecutive slices, with ``size`` set only on the last one."""
    start_expr = f"explode(sequence(1, length(bundle), {SLICE_BYTES})) AS start"
    return bundles.selectExpr("size", "bundle", start_expr).selectExpr(
        f"if(start + {SLICE_BYTES} > length(bundle), size, NULL) AS size",
        f"substr(bundle, start, {SLICE_BYTES}) AS bundle",
    )


def _unbundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = []
    for batch in batches:
        for size, bundle_slice in zip(batch["size"].to_pylist(), batch["bundle"]):
            slices.append(bundle_slice.as_py())
            if size is not None:
                yield from pa.ipc.open_stream(
                    pa.decompress(b"".join(slices), size, _CODEC)
                )
                slices = []
