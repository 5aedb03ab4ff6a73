"""Tests that sketch-based estimates stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tests import plain_facts
from tests.support import (
    parametrize_folders,
    get_executed_plan,
    to_sorted_rows,
    write_tables,
)
from varloom.analysis import sketches
from varloom.schema import POPULATIONS
from varloom.sinks.outputs import Outputs
from varloom.sources.tables import Tables


@pytest.fixture(scope="module")
def broad_dir(tmp_path_factory) -> str:
    """Write a dataset in which each track's site count far exceeds the sketch capacity."""
    bounds = {
        "a": (0, 30_000),
        "b": (10_000, 40_000),
        "c": (0, 30_000),
        "d": (35_000, 40_000),
    }
    return write_tables(
        tmp_path_factory.mktemp("broad"),
        block_variants=[("b", "chr1", pos, f"v{pos}") for pos in range(1, 40_001)],
        track_intervals=[
            (track, "chr1", *interval) for track, interval in bounds.items()
        ],
    )


@parametrize_folders("awkward_dir", "broad_dir", "empty_dir")
def test_variant_counts_are_within_five_percent(spark, folder, tmp_path):
    covered = plain_facts.covered_variants(folder)
    exact = Counter()
    for track, variants in covered.items():
        exact.update((track, "chrom", chrom) for chrom, _, _ in variants)
        exact[track, "genome", "*"] = len(variants)
    estimates = to_sorted_rows(
        sketches.approx_variants_per_track(spark, folder, tmp_path)
    )
    assert [row[:3] for row in estimates] == sorted(exact)
    assert all(
        row[3] == pytest.approx(exact[row[:3]], rel=0.05, abs=2) for row in estimates
    )

    sketch_df = Outputs(spark, tmp_path).table("variant_sketches").read()
    union_count = len(set().union(*covered.values()))
    assert sketches.estimate_variants(sketch_df).first()[0] == pytest.approx(
        union_count, rel=0.05
    )


@parametrize_folders("awkward_dir", "broad_dir", "empty_dir")
def test_track_similarity_is_within_tolerance_of_exact_jaccard(spark, folder):
    sites = plain_facts.covered_sites(folder)
    estimates = to_sorted_rows(sketches.approx_track_similarity(spark, folder))
    assert [row[:2] for row in estimates] == list(combinations(sorted(sites), 2))
    for a, b, estimate in estimates:
        exact = plain_facts.jaccard(sites[a], sites[b])
        assert estimate == exact if exact in (0, 1) else abs(estimate - exact) <= 0.03


def test_incrementally_added_sketch_matches_full_run(spark, broad_dir, tmp_path):
    expected = to_sorted_rows(
        sketches.approx_track_similarity(spark, broad_dir, tmp_path)
    )
    tables = Tables(spark, broad_dir)
    existing_df = (
        Outputs(spark, tmp_path).table("site_sketches").read().where("track != 'b'")
    )
    intervals = tables["track_intervals"].where("track = 'b'")
    combined_df = existing_df.union(
        sketches.sketch_tracks(tables["block_variants"], intervals)
    )
    assert to_sorted_rows(sketches.compare_sketches(combined_df)) == expected


def test_all_pairs_are_compared_without_broadcasting_sketches(spark):
    tracks = [f"track{number:02}" for number in range(35)]
    keys = spark.createDataFrame(
        [(track, 1) for track in tracks], "track string, key bigint"
    )
    sketch_df = keys.groupBy("track").agg(F.theta_sketch_agg("key").alias("sketch"))
    actual = sketches.compare_sketches(sketch_df)
    assert sorted(actual.collect()) == [
        (*pair, 1.0) for pair in combinations(tracks, 2)
    ]
    joins = [
        line
        for line in get_executed_plan(actual).splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert all(
        "BroadcastHashJoin [track#" in line and "BuildRight" in line for line in joins
    )


@parametrize_folders("awkward_dir", "larger_dir", "empty_dir")
def test_quantile_rank_error_is_within_one_percent(spark, folder):
    covered = plain_facts.covered_variants(folder)
    variants = plain_facts.variants(folder)
    conserved = covered["RoCC"] | covered["UCE"]
    groups = {}
    for population, is_conserved in product(POPULATIONS, (False, True)):
        af_by_id = plain_facts.best_frequencies(folder, f"af_{population}")
        members = conserved if is_conserved else variants - conserved
        if values := sorted(
            af_by_id[var_id] for _, _, var_id in members if var_id in af_by_id
        ):
            groups[population, is_conserved] = values

    estimates = to_sorted_rows(sketches.approx_frequency_quantiles(spark, folder))
    percentiles = (25, 50, 75, 90, 99)
    assert [row[:3] for row in estimates] == [
        (*key, pct) for key in groups for pct in percentiles
    ]
    for population, is_conserved, pct, count, value in estimates:
        values = groups[population, is_conserved]
        assert count == len(values) and value in values
        assert 100 * bisect_left(values, value) <= (pct + 1) * count
        assert 100 * bisect_right(values, value) >= (pct - 1) * count
