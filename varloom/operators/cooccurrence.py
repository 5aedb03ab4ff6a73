"""Per-track coverage and pairwise co-occurrence counts, without exploding sites into pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.errors import InputError
from varloom.functions.profiles import (
    WORD_BITS,
    to_list_array,
    unpack_profiles,
    profile_word_count,
)
from varloom.operators.coverage import MAX_MATRIX_CELLS, Coverage
from varloom.operators.names import create_slot_table
from varloom.operators.packs import END, SLOT, START

# This many tracks yield about 8 million pairs, which can still be collected as a matrix.
MAX_MATRIX_TRACKS = 4_096

_SUM_COLUMNS = ("shared", "size_a", "size_b", "everything")
_PAIR_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("slot_a", "slot_b", *_SUM_COLUMNS)
)


def count_cooccurrences(profiles: DataFrame, slots: int) -> DataFrame:
    """Count co-occurrences in ``profile`` for every slot pair with ``slot_a <= slot_b``.

    ``shared`` counts rows with both slots set, ``size_a`` and ``size_b`` count rows with each slot
    set, and ``everything`` is the total row count. Each task computes the Gram matrix of its binary
    profiles and emits the upper triangle, so its shuffle output depends only on the track count.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((slots, slots), np.int64)
        row_count = 0
        for batch in batches:
            counts += _weighted_gram_matrix(
                batch["profile"], np.ones(len(batch), np.int64), slots
            )
            row_count += len(batch)
        if row_count:
            yield _to_upper_triangle(counts, row_count)

    return _sum_by_slot_pair(
        profiles.select("profile").mapInArrow(count_partition, _PAIR_SCHEMA)
    )


def shared_bases(coverage: Coverage) -> DataFrame:
    """Like ``count_cooccurrences``, but count the bases covered by each slot's intervals."""
    count_bases = partial(_count_base_cooccurrences, slots=coverage.slots)
    return _sum_by_slot_pair(
        coverage.sweep(count_bases, _PAIR_SCHEMA, _merge_triangles)
    )


def to_track_pairs(pairs: DataFrame, tracks: Sequence[str]) -> DataFrame:
    """Keep pairs of different, non-empty tracks and add their names as ``track_a``, ``track_b``."""
    slot_names = create_slot_table(pairs.sparkSession, tracks)
    return (
        pairs.where("slot_a < slot_b AND size_a > 0 AND size_b > 0")
        .join(F.broadcast(slot_names.toDF("slot_a", "track_a")), "slot_a")
        .join(F.broadcast(slot_names.toDF("slot_b", "track_b")), "slot_b")
    )


def compute_cooccurrence_matrix(
    profiles: DataFrame, slots: int
) -> tuple[np.ndarray, int]:
    """Return ``count_cooccurrences`` as a symmetric matrix, along with the total row count."""
    if slots > MAX_MATRIX_TRACKS:
        raise InputError(
            f"a matrix of all pairs takes at most {MAX_MATRIX_TRACKS:,} tracks"
        )
    pairs = count_cooccurrences(profiles, slots).toArrow()
    a = pairs["slot_a"].to_numpy()
    b = pairs["slot_b"].to_numpy()
    matrix = np.zeros((slots, slots), np.int64)
    matrix[a, b] = matrix[b, a] = pairs["shared"].to_numpy()
    return matrix, pairs["everything"][0].as_py() if pairs.num_rows else 0


def _count_base_cooccurrences(
    chrom: str, intervals: np.ndarray, slots: int
) -> pa.RecordBatch:
    """Count co-occurrences over the segments between interval boundaries, weighted by length."""
    boundaries, boundary_idx = np.unique(
        intervals[:, [START, END]].ravel(), return_inverse=True
    )
    word, bit = np.divmod(np.repeat(intervals[:, SLOT], 2), WORD_BITS)
    toggles = np.zeros((len(boundaries), profile_word_count(slots)), np.int64)
    np.bitwise_xor.at(
        toggles.ravel(), boundary_idx * profile_word_count(slots) + word, 1 << bit
    )
    bitmasks = np.bitwise_xor.accumulate(toggles)[:-1]
    lengths = np.diff(boundaries) * bitmasks.any(axis=1)
    return _to_upper_triangle(
        _weighted_gram_matrix(to_list_array(bitmasks), lengths, slots), lengths.sum()
    )


def _weighted_gram_matrix(
    profiles: pa.Array, weights: np.ndarray, slots: int
) -> np.ndarray:
    gram = np.zeros((slots, slots), np.int64)
    chunk_size = max(MAX_MATRIX_CELLS // max(slots, 1), 1)
    for offset in range(0, len(profiles), chunk_size):
        bits = unpack_profiles(profiles[offset : offset + chunk_size], slots)
        is_nonempty = bits.any(axis=1)
        chunk_weights = weights[offset : offset + chunk_size][is_nonempty]
        # Floating-point multiplication is much faster, and exact while the sums fit the mantissa.
        total = chunk_weights.sum()
        dtype = (
            np.float32 if total < 2**24 else np.float64 if total < 2**53 else np.int64
        )
        matrix = bits[is_nonempty].astype(dtype)
        gram += (matrix.T @ (matrix * chunk_weights.astype(dtype)[:, None])).astype(
            np.int64
        )
    return gram


def _to_upper_triangle(counts: np.ndarray, total: int) -> pa.RecordBatch:
    a, b = np.triu_indices(len(counts))
    sizes = counts.diagonal()
    sums = [counts[a, b], sizes[a], sizes[b], np.full(len(a), total)]
    return pa.record_batch([a, b, *sums], names=["slot_a", "slot_b", *_SUM_COLUMNS])


def _merge_triangles(triangles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, triangle = 0, None
    for triangle in triangles:
        sums += np.stack([triangle[name].to_numpy() for name in _SUM_COLUMNS])
    if triangle is not None:
        yield pa.record_batch(
            [*triangle.columns[:2], *sums], names=triangle.schema.names
        )


def _sum_by_slot_pair(triangles: DataFrame) -> DataFrame:
    return triangles.groupBy("slot_a", "slot_b").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
