"""Column encodings for per-row overlap counts.

Each encodes a whole batch at once, from a matrix with one row per site and one column per track.
Most counts are zero, so jobs request the most compact format they can use. Counts are shuffled in
the sparse ``OVERLAPS`` format and only expanded afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from varloom.functions.profiles import to_list_array, pack_profiles


class DepthFormat(NamedTuple):
    """A column's name and data type, and the encoder that builds it from a count matrix."""

    name: str
    data_type: str
    encode: Callable[[np.ndarray], pa.Array]


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``np.nonzero``, but several times faster on a matrix."""
    return np.divmod(np.flatnonzero(mask), max(mask.shape[1], 1))


def _to_dense_array(counts: np.ndarray) -> pa.Array:
    return to_list_array(counts).cast(pa.list_(pa.int32()))


def _to_sparse_array(counts: np.ndarray) -> pa.Array:
    row_indices, slot_indices = _nonzero_indices(counts != 0)
    fields = [slot_indices.astype(np.int32), counts[row_indices, slot_indices]]
    offsets = np.searchsorted(row_indices, np.arange(len(counts) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["slot", "depth"])
    )


def _to_slot_array(counts: np.ndarray) -> pa.Array:
    entries = _to_sparse_array(counts)
    return pa.ListArray.from_arrays(entries.offsets, entries.values.field("slot"))


def _max_depth(counts: np.ndarray) -> pa.Array:
    return pa.array(counts.max(axis=1, initial=0), pa.int32())


def overlaps_to_dense_counts(slots: int | str) -> Column:
    """Expand sparse ``overlaps`` into a zero-filled ``counts`` array of length ``slots``."""
    segments_sql = f"transform(overlaps, (entry, at) -> array_append(array_repeat(0, {_GAP_SQL}), {_DEPTH_SQL}))"
    dense_sql = (
        f"concat(flatten({segments_sql}), array_repeat(0, {slots} - {_SLOTS_USED_SQL}))"
    )
    return F.expr(
        f"if(size(overlaps) = 0, array_repeat(0, {slots}), {dense_sql}) AS counts"
    )


def format_bed_counts(slots: int) -> Column:
    """Format ``overlaps`` as the trailing fields of a BED line: one tab-prefixed count per slot."""
    segments_sql = rf"transform(overlaps, (entry, at) -> concat(repeat('\t0', {_GAP_SQL}), '\t', {_DEPTH_SQL}))"
    dense_sql = rf"concat(array_join({segments_sql}, ''), repeat('\t0', {slots} - {_SLOTS_USED_SQL}))"
    return F.expr(rf"if(size(overlaps) = 0, repeat('\t0', {slots}), {dense_sql})")


# SQL for the number of empty slots before an ``overlaps`` entry, the entry's depth, and the number
# of slots up to and including the last entry.
_GAP_SQL = "entry.slot - coalesce(get(overlaps, at - 1).slot + 1, 0)"
_DEPTH_SQL = "int(entry.depth)"
_SLOTS_USED_SQL = "(element_at(overlaps, -1).slot + 1)"

# Dense format: one count per track.
COUNTS = DepthFormat("counts", "array<int>", _to_dense_array)

# Sparse format: the non-zero counts, each with its track's slot.
OVERLAPS = DepthFormat(
    "overlaps", "array<struct<slot: int, depth: bigint>>", _to_sparse_array
)

# The slots with a non-zero count.
SLOTS = DepthFormat("slots", "array<int>", _to_slot_array)

# The maximum count across tracks.
MAX_DEPTH = DepthFormat("deepest", "int", _max_depth)

# A bitset of the tracks with a non-zero count.
PROFILE = DepthFormat("profile", "array<bigint>", pack_profiles)
