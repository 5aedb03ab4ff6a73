"""Tests that overlap counting uses bounded Python worker memory regardless of task input size."""

from __future__ import annotations

import tracemalloc
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from varloom.functions import depths
from varloom.operators import coverage, packs, sweeps
from varloom.operators.tiling import REGION_BITS

SLOTS = 100
INTERVALS = 1_000_000
BATCH_ROWS = 10_000
MAX_PEAK_BYTES = 30 * 2**20


@pytest.fixture(scope="module")
def scanned() -> list[pa.RecordBatch]:
    indices = np.arange(INTERVALS)
    columns = {"slot": indices % SLOTS, "start": indices * 50, "end": indices * 50 + 1}
    return pa.table({"chrom": pa.repeat("chr1", INTERVALS), **columns}).to_batches(
        BATCH_ROWS
    )


@pytest.fixture(scope="module")
def packed(scanned) -> pa.Table:
    table = pa.Table.from_batches(packs._pack_batches(iter(scanned)))
    pos = table["region"].to_numpy() << REGION_BITS
    return table.drop_columns("region").append_column("pos", [pos]).combine_chunks()


def measure_peak_bytes(batches: Iterable[pa.RecordBatch]) -> int:
    tracemalloc.start()
    try:
        assert sum(map(len, batches))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_packing_uses_bounded_memory(scanned):
    assert measure_peak_bytes(packs._pack_batches(iter(scanned))) < MAX_PEAK_BYTES


def test_packed_batches_are_small_and_preserve_all_intervals(packed):
    assert (
        max(batch.nbytes for batch in packed.to_batches(BATCH_ROWS))
        < MAX_PEAK_BYTES / 2
    )
    unpacked = packs.append_unpacked_intervals(
        packs.EMPTY_INTERVALS, packed.to_batches()[0]
    )
    assert np.array_equal(unpacked[:, packs.START], np.arange(INTERVALS) * 50)


@pytest.mark.parametrize(
    "gauge", [packs.site_depths, partial(sweeps._count_bases_in_region, repeats=True)]
)
def test_overlap_counting_for_sparse_rows_uses_bounded_memory(packed, gauge):
    pos = np.arange(1, INTERVALS * 50, 10_000)
    query_rows = pa.table(
        {"chrom": pa.repeat("chr1", len(pos)), "pos": pos, "end_pos": pos + 5}
    )
    combined = pa.concat_tables(
        [packed, query_rows], promote_options="default"
    ).sort_by("pos")
    batches = iter(combined.to_batches(BATCH_ROWS))
    result_batches = coverage._measure_rows(
        batches, SLOTS, depths.OVERLAPS, True, gauge
    )
    assert measure_peak_bytes(result_batches) < MAX_PEAK_BYTES


def test_merging_region_intervals_uses_bounded_memory(packed):
    batches = iter(packed.to_batches(BATCH_ROWS))
    merge_intervals = partial(sweeps._merge_region_intervals, slots=SLOTS)
    assert (
        measure_peak_bytes(coverage._summarise_regions(batches, merge_intervals))
        < MAX_PEAK_BYTES
    )
