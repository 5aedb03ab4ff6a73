"""Tests for interval overlap counting against brute-force references."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from tests.support import get_executed_plan, to_sorted_rows, run_sql
from varloom.functions import depths
from varloom.functions.profiles import unpack_profiles
from varloom.operators import packs, tiling
from varloom.operators.coverage import Coverage
from varloom.operators.intervals import join_covering, prune_intervals_to_site_bounds
from varloom.operators.sweeps import count_interval_overlaps
from varloom.operators.tiling import Tiling
from varloom.schema import INTERVAL_COLUMNS, SITE_COLUMNS
from varloom.sources.tables import Tables

SLOTS = 3
interval_lists = st.lists(
    st.tuples(
        st.integers(0, SLOTS - 1),
        st.integers(-5, 30),
        st.integers(1, 12),
        st.integers(1, 4),
    )
).map(
    lambda rows: np.array([(s, a, a + n, d) for s, a, n, d in rows], np.int64).reshape(
        -1, 4
    )
)
count_matrices = arrays(
    np.int64,
    array_shapes(min_dims=2, max_dims=2, max_side=70),
    elements=st.sampled_from([0, 0, 1, 9, 10, 100, 127, 128, 1_005, 2**31 - 1]),
)


def brute_force_coverage(positions, intervals) -> list[list[int]]:
    return [
        [
            sum(d for s, a, b, d in intervals if s == slot and a < pos <= b)
            for slot in range(SLOTS)
        ]
        for pos in positions
    ]


@given(interval_lists, st.lists(st.integers(-8, 45)))
def test_depths_match_brute_force(intervals, positions):
    positions = np.array(sorted(positions), np.int64)
    actual = packs.compute_depths(positions, intervals, SLOTS)
    assert actual.tolist() == brute_force_coverage(positions, intervals)


@given(interval_lists)
def test_flatten_intervals_preserves_depths_and_removes_overlaps(intervals):
    flat = packs.flatten_intervals(intervals)
    positions = range(-8, 45)
    assert brute_force_coverage(positions, flat) == brute_force_coverage(
        positions, intervals
    )
    for (slot, _, end, _), (next_slot, next_start, _, _) in zip(flat, flat[1:]):
        assert (slot, end) <= (next_slot, next_start)


@given(count_matrices)
def test_depth_encodings_match_input_counts(counts):
    rows = counts.tolist()
    assert depths.COUNTS.encode(counts).to_pylist() == rows
    assert depths.MAX_DEPTH.encode(counts).to_pylist() == [max(row) for row in rows]
    assert depths.OVERLAPS.encode(counts).to_pylist() == [
        [{"slot": slot, "depth": count} for slot, count in enumerate(row) if count]
        for row in rows
    ]
    assert depths.SLOTS.encode(counts).to_pylist() == [
        np.flatnonzero(row).tolist() for row in rows
    ]
    assert (
        unpack_profiles(depths.PROFILE.encode(counts), counts.shape[1]) == (counts > 0)
    ).all()


@pytest.mark.parametrize("max_tiles", [4, tiling.MAX_TILES])
@pytest.mark.parametrize("by", [None, "chrom", "block_id"])
def test_counts_and_order_are_independent_of_tiling(
    spark, awkward_dir, as_if_large, monkeypatch, by, max_tiles
):
    monkeypatch.setattr(tiling, "MAX_TILES", max_tiles)
    tables = Tables(spark, awkward_dir)
    variants = tables["block_variants"].select("block_id", *SITE_COLUMNS)
    plan = Tiling(variants, by)
    actual = plan.in_order(
        tables.coverage(tables.tracks).measure(variants, depths.COUNTS, plan)
    )
    actual = actual.toArrow()

    intervals = to_sorted_rows(
        tables["track_intervals"].select("track", *INTERVAL_COLUMNS).dropna()
    )
    assert plan.crowded
    assert to_sorted_rows(actual.drop_columns("counts")) == to_sorted_rows(variants)
    for _, chrom, pos, counts in to_sorted_rows(actual):
        covering_tracks = [
            t
            for t, c, a, b in intervals
            if c == chrom and pos is not None and a < pos <= b
        ]
        assert counts == [covering_tracks.count(track) for track in tables.tracks]
    sort_keys = actual.select([by or "chrom", "pos"])
    assert [tuple(row.values()) for row in sort_keys.to_pylist()] == to_sorted_rows(
        sort_keys
    )


def test_skewed_position_is_spread_across_partitions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(tiling, "TASK_ROWS", 1_000)
    sites = spark.range(0, 12_000, numPartitions=40).selectExpr(
        "'chr1' AS chrom", "if(id % 3 = 0, 77, id * 5000) AS pos"
    )
    partition_sizes = (
        Tiling(sites).distribute(sites).groupBy(F.spark_partition_id()).count()
    )
    assert max(size for _, size in partition_sizes.collect()) < 2_000


def test_heavily_overlapping_intervals_are_compacted_before_shuffle(spark):
    intervals = spark.range(0, 2 * packs.PILE_INTERVALS, numPartitions=1).selectExpr(
        "'chr1' AS chrom", "id % 10 AS start_pos", "100L AS end_pos", "0 AS slot"
    )
    (row,) = packs.pack_intervals(intervals).collect()
    packed = np.frombuffer(row.pack, np.int64).reshape(-1, 4)
    assert len(packed) == 10
    assert packed[-1].tolist() == [0, 9, 100, 2 * packs.PILE_INTERVALS]


def test_slot_indices_are_preserved_with_hundreds_of_tracks(spark):
    tracks = [f"track{number}" for number in range(700)]
    intervals = spark.range(700).selectExpr(
        "'track' || id AS track",
        "'chr1' AS chrom",
        "id AS start_pos",
        "id + 2 AS end_pos",
    )
    sites = spark.range(2, 701).selectExpr("'chr1' AS chrom", "id AS pos")
    actual = Coverage.of_tracks(intervals, tracks).slot_lists(sites, SITE_COLUMNS)
    assert to_sorted_rows(actual) == [
        ("chr1", pos, [pos - 2, pos - 1]) for pos in range(2, 701)
    ]


def test_coverage_shuffles_once_with_filter_pushdown_and_column_pruning(
    spark, sample_dir
):
    tables = Tables(spark, sample_dir)
    plan = get_executed_plan(
        tables.coverage(["RoCC", "UCE"]).profiles(
            tables["block_variants"], SITE_COLUMNS
        )
    )
    assert plan.replace("BroadcastExchange", "").count("Exchange") == 1
    assert "In(track, [RoCC,UCE])" in plan
    assert "peak_name" not in plan and "variant_id" not in plan


@pytest.mark.parametrize("bits", [3, 30])
def test_interval_join_is_independent_of_bin_width(spark, sample_dir, bits):
    tables = Tables(spark, sample_dir)
    sites = tables["block_variants"].select(*SITE_COLUMNS)
    elements = tables["regulatory_elements"].select(*INTERVAL_COLUMNS)
    reference_sql = """SELECT chrom, pos, start_pos, end_pos
        FROM block_variants JOIN regulatory_elements USING (chrom)
        WHERE start_pos < pos AND pos <= end_pos"""
    pairs = join_covering(sites, elements, bits=bits)
    assert to_sorted_rows(pairs) == to_sorted_rows(run_sql(sample_dir, reference_sql))


def test_interval_overlap_counts_match_pairwise_sql(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    reference_sql = """SELECT chrom, e.start_pos, e.end_pos, track, count(*) AS overlapping,
            count(*) FILTER (t.start_pos <= e.start_pos) AS on_first_base
        FROM (SELECT DISTINCT chrom, start_pos, end_pos FROM regulatory_elements) e
        JOIN track_intervals t USING (chrom)
        WHERE greatest(e.start_pos, t.start_pos) < least(e.end_pos, t.end_pos)
            AND e.start_pos < e.end_pos AND t.start_pos < t.end_pos
        GROUP BY ALL"""
    coverage = tables.coverage(tables.tracks)
    counts = coverage.named(
        count_interval_overlaps(tables["regulatory_elements"], coverage)
    )
    counts = counts.select(*INTERVAL_COLUMNS, "track", "count", "first_base_count")
    assert to_sorted_rows(counts) == to_sorted_rows(run_sql(awkward_dir, reference_sql))


def test_interval_pruning_pushes_down_filter_and_preserves_matches(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    sites = tables["block_variants"].where("chrom = 'chr6'").select(*SITE_COLUMNS)
    intervals = tables["track_intervals"]
    pruned = prune_intervals_to_site_bounds(intervals, sites)
    assert "EqualTo(chrom,chr6)" in get_executed_plan(pruned)
    assert to_sorted_rows(join_covering(sites, pruned)) == to_sorted_rows(
        join_covering(sites, intervals)
    )


def test_sparse_counts_expand_to_zero_filled_dense_counts(spark):
    rows = [[0, 0, 0, 0], [7, 0, 0, 0], [0, 0, 0, 300], [0, 1, 2, 0], [1, 0, 10, 1]]
    sparse = enumerate(depths.OVERLAPS.encode(np.array(rows)).to_pylist())
    df = spark.createDataFrame(sparse, f"n int, overlaps {depths.OVERLAPS.data_type}")
    actual = (
        df.orderBy("n")
        .select(depths.overlaps_to_dense_counts(4), depths.format_bed_counts(4))
        .collect()
    )
    assert actual == [(row, "".join(f"\t{count}" for count in row)) for row in rows]
