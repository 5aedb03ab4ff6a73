"""Approximate aggregations using bounded-size sketches that can be stored and merged later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.depths import SLOTS
from varloom.functions.values import all_not_null
from varloom.operators.coverage import Coverage
from varloom.operators.joins import TASK_TILES, round_up_to_parallelism
from varloom.operators.keyed import JoinSide
from varloom.operators.lookups import max_frequency_lookup, with_variant_lookups
from varloom.operators.names import collect_distinct_names, create_slot_table
from varloom.schema import (
    CONSERVATION_TRACKS,
    FREQUENCY_COLUMNS,
    POPULATIONS,
    SITE_COLUMNS,
    VARIANT_COLUMNS,
)
from varloom.sinks.outputs import Outputs
from varloom.sources.tables import Tables

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8 percent.
COUNT_SKETCH_BITS = 14

# Retaining the 2 ** 12 smallest site hashes per track keeps the Jaccard standard error below 0.008.
SITE_SKETCH_BITS = 12

# Tracks per comparison group. Each sketch is replicated in the shuffle once per other group.
TILE_TRACKS = 16

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def approx_variants_per_track(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct variant count of each track, per chromosome and genome-wide.

    Writes one sketch per track and chromosome; ``estimate_variants`` can merge any subset of them.
    """
    tables = Tables(spark, tables_dir)
    keys = _hash_covered_keys(
        tables["block_variants"], VARIANT_COLUMNS, tables.coverage(tables.tracks)
    )
    sketch = F.hll_sketch_agg("key", COUNT_SKETCH_BITS)
    sketches = keys.groupBy("track", "chrom").agg(sketch.alias("sketch"))
    stored_sketches = (
        Outputs(spark, output).table("variant_sketches").write(sketches).read()
    )
    sketches_by_grain = stored_sketches.selectExpr(
        "track", "stack(2, 'chrom', chrom, 'genome', '*') AS (grain, chrom)", "sketch"
    )
    return estimate_variants(sketches_by_grain, "track", "grain", "chrom")


def estimate_variants(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge each group's sketches and return the distinct count estimate as ``approx_variants``."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy(*keys).agg(estimate.alias("approx_variants"))


def approx_track_similarity(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the Jaccard index of variant sites for each pair of tracks, using stored sketches.

    To compare a new track, append its ``sketch_tracks`` row to them and call ``compare_sketches``.
    """
    tables = Tables(spark, tables_dir)
    sketches = sketch_tracks(tables["block_variants"], tables["track_intervals"])
    return compare_sketches(
        Outputs(spark, output).table("site_sketches").write(sketches).read()
    )


def sketch_tracks(variants: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return ``(track, sketch)`` with a theta sketch of each track's variant sites, if it has any."""
    coverage = Coverage.of_tracks(intervals, collect_distinct_names(intervals, "track"))
    sketch = F.theta_sketch_agg("key", SITE_SKETCH_BITS)
    return (
        _hash_covered_keys(variants, SITE_COLUMNS, coverage)
        .groupBy("track")
        .agg(sketch.alias("sketch"))
    )


def compare_sketches(sketches: DataFrame) -> DataFrame:
    """Compute ``approx_jaccard`` for each pair of track sketches. Exact when the union is small."""
    tracks = collect_distinct_names(sketches, "track")
    slots = F.broadcast(create_slot_table(sketches.sparkSession, tracks))
    indexed_sketches = sketches.join(slots, "track").select("slot", "track", "sketch")
    last_group = max(len(tracks) - 1, 0) // TILE_TRACKS
    num_partitions = round_up_to_parallelism(
        sketches, (last_group + 1) * (last_group + 2) / 2 / TASK_TILES
    )

    def replicate_to_tiles(
        side: str, other_side: str, other_groups_sql: str
    ) -> DataFrame:
        return (
            indexed_sketches.toDF(
                *(f"{name}_{side}" for name in indexed_sketches.columns)
            )
            .selectExpr("*", f"int(slot_{side} div {TILE_TRACKS}) AS group_{side}")
            .selectExpr("*", f"explode({other_groups_sql}) AS group_{other_side}")
            .repartition(num_partitions, "group_a", "group_b")
        )

    left = replicate_to_tiles("a", "b", f"sequence(group_a, {last_group})")
    # Spark's size estimate ignores the explode, so it would broadcast this side without the hint.
    right = replicate_to_tiles("b", "a", "sequence(0, group_b)").hint("shuffle_hash")
    pairs = left.join(right, ["group_a", "group_b"]).where("slot_a < slot_b")
    # Restrict the intersection to the union's sample so that the ratio is a simple proportion.
    union = F.theta_union("sketch_a", "sketch_b", SITE_SKETCH_BITS)
    intersection = F.theta_intersection(
        F.theta_intersection("sketch_a", "sketch_b"), union
    )
    jaccard = F.theta_sketch_estimate(intersection) / F.theta_sketch_estimate(union)
    return pairs.select("track_a", "track_b", jaccard.alias("approx_jaccard"))


def approx_frequency_quantiles(
    spark: SparkSession, tables_dir: str, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate each population's frequency quantiles, inside and outside conserved regions."""
    tables = Tables(spark, tables_dir)
    block_variants = tables["block_variants"]
    conserved = Coverage.of_groups(
        tables["track_intervals"], is_conserved=CONSERVATION_TRACKS
    )
    frequencies = max_frequency_lookup(tables["allele_frequencies"], *FREQUENCY_COLUMNS)
    quantiles = F.percentile_approx(
        "value", [pct / 100 for pct in percents], QUANTILE_ACCURACY
    )
    labelled_quantiles = F.arrays_zip(
        F.lit(list(percents)).alias("pct"), "approx_frequency"
    )
    return (
        with_variant_lookups(
            JoinSide(
                conserved.flags(block_variants, VARIANT_COLUMNS), like=block_variants
            ),
            frequencies,
            how="inner",
        )
        .withColumnsRenamed(dict(zip(FREQUENCY_COLUMNS, POPULATIONS)))
        .unpivot("is_conserved", list(POPULATIONS), "population", "value")
        .where(F.col("value").isNotNull())
        .groupBy("population", "is_conserved")
        .agg(F.count("*").alias("value_count"), quantiles.alias("approx_frequency"))
        .select(
            "population", "is_conserved", "value_count", F.inline(labelled_quantiles)
        )
        .select("population", "is_conserved", "pct", "value_count", "approx_frequency")
    )


def _hash_covered_keys(
    variants: DataFrame, columns: Sequence[str], coverage: Coverage
) -> DataFrame:
    """Hash ``columns`` into ``key``, with one row per covering track. Sketches ignore duplicates."""
    keys = variants.where(all_not_null(*columns)).select(
        *SITE_COLUMNS, F.xxhash64(*columns).alias("key")
    )
    return coverage.named(
        coverage.measure(keys, SLOTS).withColumn("slot", F.explode("slots"))
    )
