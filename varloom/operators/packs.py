"""Pack intervals by genomic region so that many of them are shuffled as a single row.

Within a task, intervals are the rows of a matrix with the columns ``SLOT`` (the track index),
``START``, ``END`` and ``DEPTH`` (the number of intervals the row represents). A *pack* is such a
matrix serialized to bytes. Large groups are flattened before and after the shuffle, so a region
never holds more than one row per track and base, regardless of how many intervals it contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varloom.operators.intervals import (
    bin_range,
    is_long,
    filter_valid_intervals,
    explode_to_bins,
)
from varloom.operators.tiling import REGION_BITS, site_region

SLOT, START, END, DEPTH = range(4)
EMPTY_INTERVALS = np.empty((0, 4), np.int64)

# Number of intervals a scan task buffers before packing, and the maximum number per pack. Spark
# sizes Arrow batches by row count, so the pack size also bounds the batch size in downstream tasks.
GATHERED_INTERVALS = 150_000
PACK_INTERVALS = 32

# Groups with fewer intervals than this are not worth flattening.
PILE_INTERVALS = 50_000

# Very few chromosomes are longer than this.
OVERSIZED_THRESHOLD_BASES = 2**31


def pack_intervals(
    slotted_intervals: DataFrame, sites: DataFrame | None = None
) -> DataFrame:
    """Pack intervals into ``(chrom, region, pos, pack)`` rows.

    ``pos`` is just before the first position of the region. An interval is packed into every region
    that it shares with another interval or with one of ``sites``.
    """
    schema = "chrom string, region bigint, pack binary"
    packs = _split_at_region_boundaries(
        filter_valid_intervals(slotted_intervals), sites
    ).mapInArrow(_pack_batches, schema)
    return packs.withColumn("pos", F.shiftleft("region", REGION_BITS))


def append_unpacked_intervals(
    intervals: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Deserialize the packs in ``batch`` and return them appended to ``intervals``."""
    packed = b"".join(batch["pack"].drop_null().to_numpy(zero_copy_only=False))
    return np.concatenate([intervals, np.frombuffer(packed, np.int64).reshape(-1, 4)])


def flatten_intervals(intervals: np.ndarray) -> np.ndarray:
    """Return non-overlapping intervals per slot with the same depths, sorted by slot and start."""
    slot = np.repeat(intervals[:, SLOT], 2)
    endpoints = intervals[:, [START, END]].ravel()
    deltas = np.outer(intervals[:, DEPTH], [1, -1]).ravel()
    order = np.lexsort((endpoints, slot))
    # Each slot's deltas sum to zero, so a single cumulative sum works across all slots.
    slot = slot[order]
    endpoints = endpoints[order]
    depth = deltas[order].cumsum()
    covered_idx = np.flatnonzero((depth[:-1] > 0) & (endpoints[:-1] < endpoints[1:]))
    return np.column_stack(
        [
            slot[covered_idx],
            endpoints[covered_idx],
            endpoints[covered_idx + 1],
            depth[covered_idx],
        ]
    )


def compute_depths(pos: np.ndarray, intervals: np.ndarray, slots: int) -> np.ndarray:
    """Sum the depths of the covering intervals per position and slot. ``pos`` must be sorted."""
    start_idx = np.searchsorted(pos, intervals[:, START], side="right")
    end_idx = np.searchsorted(pos, intervals[:, END], side="right")
    hits = np.flatnonzero(start_idx < end_idx)
    slot = intervals[hits, SLOT]
    depth = intervals[hits, DEPTH]
    deltas = np.zeros((len(pos) + 1, slots), np.int64)
    np.add.at(deltas.ravel(), start_idx[hits] * slots + slot, depth)
    np.subtract.at(deltas.ravel(), end_idx[hits] * slots + slot, depth)
    return deltas.cumsum(axis=0, out=deltas)[:-1]


def site_depths(rows: pa.RecordBatch, intervals: np.ndarray, slots: int) -> np.ndarray:
    """Apply ``compute_depths`` to rows sorted by ``pos``, nulls first. Null positions get zeros."""
    return compute_depths(
        rows["pos"].fill_null(np.iinfo(np.int64).min).to_numpy(), intervals, slots
    )


def _split_at_region_boundaries(
    intervals: DataFrame, sites: DataFrame | None
) -> DataFrame:
    """Split intervals at region boundaries. Oversized ones are split only at occupied regions."""
    first_bin, last_bin = bin_range(REGION_BITS)
    # Parquet statistics can rule out the first predicate, so this check can avoid a table scan.
    is_oversized = F.expr(
        f"start_pos < -{OVERSIZED_THRESHOLD_BASES} OR end_pos > {OVERSIZED_THRESHOLD_BASES}"
    )
    is_oversized &= is_long(REGION_BITS)
    segments = intervals.where(~is_oversized).withColumn(
        "bin", F.explode(F.sequence(first_bin, last_bin))
    )
    segments = segments.withColumn("next_bin", F.col("bin") + 1)
    oversized_intervals = intervals.where(is_oversized)
    if not oversized_intervals.isEmpty():
        occupied_bins = segments.select("chrom", "bin")
        occupied_bins = occupied_bins.union(
            oversized_intervals.select("chrom", F.explode(F.array(first_bin, last_bin)))
        )
        occupied_bins = (
            occupied_bins
            if sites is None
            else occupied_bins.union(sites.select("chrom", site_region()))
        )
        next_bin = F.lead("bin").over(Window.partitionBy("chrom").orderBy("bin"))
        occupied_bins = occupied_bins.distinct().withColumn("next_bin", next_bin)
        exploded = explode_to_bins(oversized_intervals, occupied_bins, REGION_BITS)
        segments = segments.unionByName(exploded.join(occupied_bins, ["chrom", "bin"]))
    start = F.greatest("start_pos", F.shiftleft("bin", REGION_BITS))
    boundary = F.when(F.col("bin") < last_bin, F.shiftleft("next_bin", REGION_BITS))
    return segments.select(
        "chrom",
        "slot",
        start.alias("start"),
        F.coalesce(boundary, "end_pos").alias("end"),
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_batches, row_count = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        row_count += batch.num_rows
        if row_count >= GATHERED_INTERVALS:
            yield _build_packs(pa.concat_batches(buffered_batches))
            buffered_batches, row_count = [], 0
    if row_count:
        yield _build_packs(pa.concat_batches(buffered_batches))


def _build_packs(segments: pa.RecordBatch) -> pa.RecordBatch:
    columns = [segments[name].to_numpy() for name in ("slot", "start", "end")]
    intervals = np.column_stack([*columns, np.ones(len(segments), np.int64)])
    chroms = segments["chrom"].dictionary_encode()
    chrom = chroms.indices.to_numpy()
    region = intervals[:, START] >> REGION_BITS
    order = np.lexsort((region, chrom))
    chrom, region = chrom[order], region[order]
    group_starts = np.flatnonzero(
        np.append(True, (np.diff(chrom) != 0) | (np.diff(region) != 0))
    )
    intervals, sizes = _flatten_large_groups(
        intervals.take(order, axis=0), group_starts
    )

    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    idx_in_group = np.arange(len(intervals)) - (sizes.cumsum() - sizes)[group_ids]
    pack_starts = np.flatnonzero(idx_in_group % PACK_INTERVALS == 0)
    offsets = np.append(pack_starts, len(intervals)) * intervals[0].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(intervals.ravel())]
    packs = pa.Array.from_buffers(pa.large_binary(), len(pack_starts), buffers).cast(
        pa.binary()
    )
    group_starts = group_starts[group_ids[pack_starts]]
    return pa.record_batch(
        {
            "chrom": chroms.dictionary.take(chrom[group_starts]),
            "region": region[group_starts],
            "pack": packs,
        }
    )


def _flatten_large_groups(
    intervals: np.ndarray, group_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten groups larger than ``PILE_INTERVALS``. Return the intervals and all group sizes."""
    sizes = np.diff(group_starts, append=len(intervals))
    parts, offset = [], 0
    for group_id in np.flatnonzero(sizes > PILE_INTERVALS):
        start = group_starts[group_id]
        end = group_starts[group_id] + sizes[group_id]
        parts += [intervals[offset:start], flatten_intervals(intervals[start:end])]
        sizes[group_id], offset = len(parts[-1]), end
    return np.concatenate([*parts, intervals[offset:]]) if parts else intervals, sizes
