"""Analyses that compare trait-linked variants with all other variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.functions.values import all_not_null, fill_null, total
from varloom.operators.joins import join_listing, tasks_for
from varloom.operators.keyed import JoinSide
from varloom.operators.lookups import (
    find_matched_variants,
    max_frequency_lookup,
    trait_links,
    with_variant_lookups,
)
from varloom.schema import VARIANT_COLUMNS
from varloom.session import materialize
from varloom.sources.tables import Tables

# A variant's frequency bin is the number of edges less than or equal to its frequency.
FREQUENCY_BIN_EDGES = (0.001, 0.01, 0.05, 0.2)

# Approximate number of chunks per task when sorting a stratum for sampling.
DRAW_CHUNKS_PER_TASK = 2

_STRATUM_COLUMNS = ("chrom", "frequency_bin", "in_element")
_CONTINGENCY_CELLS = ("positive_in", "negative_in", "positive_out", "negative_out")


def qtl_track_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each track's log odds ratio for trait-linked variants, with a jackknife standard error.

    Variants within a block are not independent, so the jackknife leaves out whole blocks.
    """
    tables = Tables(spark, tables_dir)
    coverage = tables.coverage(tables.tracks)
    columns = ["block_id", *VARIANT_COLUMNS]
    block_variants = tables["block_variants"]
    trait_lookup = trait_links(tables["regulatory_evidence"], tables["rsid_crosswalk"])
    # Count the few trait-linked variants a second time to avoid joining all the others by ID.
    positives = materialize(
        find_matched_variants(block_variants, columns, trait_lookup), "positives"
    )
    combined = positives.union(block_variants.select(*columns, F.lit(False)))
    # An extra slot, appended to every variant, provides the per-block totals.
    block_total_slot = coverage.slots
    counts = materialize(
        coverage.slot_lists(combined, combined.columns)
        .withColumn("slot", F.explode(F.array_append("slots", block_total_slot)))
        .groupBy("block_id", "slot")
        .agg(
            F.count_if("qtl").alias("positive_in"),
            (F.count_if(~F.col("qtl")) - F.count_if("qtl")).alias("negative_in"),
        ),
        "counts",
    )
    # Include every (block, track) pair, even if the track covers none of the block's variants.
    block_counts = (
        counts.where(F.col("slot") == block_total_slot)
        .selectExpr("block_id", "positive_in AS positive", "negative_in AS negative")
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(block_total_slot))))
        .where(F.col("slot") < block_total_slot)
        .join(counts, ["block_id", "slot"], "left")
        .withColumns({name: fill_null(name, 0) for name in _CONTINGENCY_CELLS[:2]})
        .withColumn("positive_out", F.col("positive") - F.col("positive_in"))
        .withColumn("negative_out", F.col("negative") - F.col("negative_in"))
    )
    cell_totals = [
        F.sum(name).over(Window.partitionBy("slot")) for name in _CONTINGENCY_CELLS
    ]
    jackknife_log_odds = _log_odds_ratio(
        *(
            cell_total - F.col(name)
            for cell_total, name in zip(cell_totals, _CONTINGENCY_CELLS)
        )
    )
    return (
        block_counts.select(
            "slot",
            jackknife_log_odds.alias("left_out"),
            *(
                cell_total.alias(name)
                for cell_total, name in zip(cell_totals, _CONTINGENCY_CELLS)
            ),
        )
        .groupBy("slot", *_CONTINGENCY_CELLS)
        .agg(F.sqrt((F.count("*") - 1) * F.var_pop("left_out")).alias("std_error"))
        .where(F.col("positive_in") + F.col("negative_in") > 0)
        .transform(coverage.named)
        .select(
            "track",
            *_CONTINGENCY_CELLS,
            _log_odds_ratio(*map(F.col, _CONTINGENCY_CELLS)).alias("log_odds"),
            "std_error",
        )
    )


def _log_odds_ratio(*cells: Column) -> Column:
    """Compute the log odds ratio of a 2x2 table, adding 0.5 to each cell to keep it finite."""
    positive_in, negative_in, positive_out, negative_out = (
        cell + 0.5 for cell in cells
    )
    return F.ln((positive_in * negative_out) / (negative_in * positive_out))


def matched_control_variants(
    spark: SparkSession, tables_dir: str, seed: int = 0
) -> DataFrame:
    """Sample a matched control for each trait-linked variant.

    Variants are stratified by chromosome, frequency bin and regulatory element overlap. Within a
    stratum, cases and candidates are ranked separately by a seeded hash and paired by rank, so
    sampling is deterministic and without replacement.
    """
    tables = Tables(spark, tables_dir)
    block_variants = tables["block_variants"]
    variants = with_variant_lookups(
        JoinSide(
            tables.in_element.flags(block_variants, VARIANT_COLUMNS),
            like=block_variants,
        ),
        max_frequency_lookup(tables["allele_frequencies"], "af"),
        trait_links(tables["regulatory_evidence"], tables["rsid_crosswalk"]),
    )
    frequency_bin = total(
        (F.col("af") >= edge).cast("int") for edge in FREQUENCY_BIN_EDGES
    )
    pool = variants.where(all_not_null("af")).select(
        *VARIANT_COLUMNS,
        frequency_bin.alias("frequency_bin"),
        "in_element",
        F.col("qtl").isNotNull().alias("is_case"),
    )
    ranked = _rank_within_strata(materialize(pool, "pool"), seed)
    controls = ranked.where("NOT is_case").selectExpr(
        *_STRATUM_COLUMNS, "turn", "pos AS control_pos", "variant_id AS control_id"
    )
    return (
        ranked.where("is_case")
        .join(controls, ["turn", *_STRATUM_COLUMNS], "left")
        .select(
            *VARIANT_COLUMNS, "frequency_bin", "in_element", "control_pos", "control_id"
        )
    )


def _rank_within_strata(pool: DataFrame, seed: int) -> DataFrame:
    """Rank each stratum's cases and candidates separately in seeded random order, as ``turn``.

    A stratum is too large for one task, so it is ranked in chunks. Chunks are hash ranges, so the
    chunk count does not affect the order. Candidate chunks that start after the last case's rank
    can never be sampled, so they are pruned before sorting.
    """
    sort_hash = F.xxhash64(F.lit(seed), *VARIANT_COLUMNS)
    pool = pool.withColumn(
        "chunk", F.floor(sort_hash / 2.0**64 * DRAW_CHUNKS_PER_TASK * tasks_for(pool))
    )
    chunk_keys = [*_STRATUM_COLUMNS, "is_case", "chunk"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*_STRATUM_COLUMNS, "is_case").orderBy("chunk")
    )
    case_count = F.sum(F.when(F.col("is_case"), F.col("count"))).over(
        Window.partitionBy(*_STRATUM_COLUMNS)
    )
    chunk_offsets = (
        pool.groupBy(*chunk_keys)
        .count()
        .select(
            *chunk_keys,
            (cumulative_count - F.col("count")).alias("before"),
            case_count.alias("cases"),
        )
        .where("before < cases")
    )
    rank_in_chunk = F.row_number().over(
        Window.partitionBy(*chunk_keys).orderBy(sort_hash, "pos", "variant_id")
    )
    return join_listing(pool, chunk_offsets, chunk_keys, "inner").withColumn(
        "turn", F.col("before") + rank_in_chunk
    )
