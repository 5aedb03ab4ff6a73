"""Jobs that prioritise variants and cell types for follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.functions.values import fill_null, total
from varloom.operators import lookups
from varloom.operators.clumping import with_lead_variants
from varloom.operators.keyed import JoinSide
from varloom.operators.names import create_local_df
from varloom.schema import EVIDENCE_FLAGS, VARIANT_COLUMNS
from varloom.session import materialize
from varloom.sources.tables import Tables


def top_variants_per_block(
    spark: SparkSession, tables_dir: str, per_block: int = 10
) -> DataFrame:
    """Return the top variants in each block, ranked by the number of supporting flags.

    Three flags come from positional overlaps and four from evidence joined by variant ID.
    """
    tables = Tables(spark, tables_dir)
    variants_df = tables["block_variants"]
    coverage = tables.open_or_conserved + tables.in_element
    evidence_df = tables["regulatory_evidence"].where(" OR ".join(EVIDENCE_FLAGS))
    annotated_df = lookups.with_variant_lookups(
        JoinSide(
            coverage.flags(variants_df, ["block_id", *VARIANT_COLUMNS]),
            like=variants_df,
        ),
        lookups.max_evidence_lookup(
            evidence_df, tables["rsid_crosswalk"], *EVIDENCE_FLAGS
        ),
        lookups.max_score_lookup(tables["missense_scores"]),
    )
    flag_cols = (*coverage.names, *EVIDENCE_FLAGS)
    support = total(fill_null(name, False).cast("int") for name in flag_cols)
    # Spark applies the rank limit in each task before the shuffle, so large blocks shuffle few rows.
    rank_window = Window.partitionBy("block_id").orderBy(
        F.desc("support"), F.desc("am_pathogenicity"), "pos", "chrom", "variant_id"
    )
    return (
        annotated_df.withColumn("support", support)
        .withColumn("am_pathogenicity", lookups.pathogenicity_or_default())
        .withColumn("block_rank", F.row_number().over(rank_window))
        .where(F.col("block_rank") <= per_block)
        .select(
            "block_id", "block_rank", *VARIANT_COLUMNS, "support", "am_pathogenicity"
        )
    )


def clump_lead_variants(
    spark: SparkSession, tables_dir: str, min_score: float = 0.5, reach: int = 5_000
) -> DataFrame:
    """Clump high-scoring variants by distance, assigning each non-lead to a higher-ranked lead."""
    tables = Tables(spark, tables_dir)
    strong_evidence_df = tables["regulatory_evidence"].where(
        F.col("evidence_score").between(min_score, 1)
    )
    score_lookup = lookups.max_evidence_lookup(
        strong_evidence_df, tables["rsid_crosswalk"], "evidence_score"
    )
    candidates_df = lookups.find_matched_variants(
        tables["block_variants"], ["block_id", *VARIANT_COLUMNS], score_lookup
    )
    is_lead = (F.col("lead_pos") == F.col("pos")) & (
        F.col("lead_id") == F.col("variant_id")
    )
    return with_lead_variants(candidates_df, "evidence_score", reach).withColumn(
        "is_lead", is_lead
    )


def greedy_cell_type_panel(
    spark: SparkSession, tables_dir: str, panel_size: int = 10
) -> DataFrame:
    """Select a cell type panel by greedy maximum coverage of trait-linked variants.

    Each iteration adds the cell type whose open chromatin covers the most uncovered variants.
    Variants that are open in the same cell types are aggregated once, before the loop.
    """
    tables = Tables(spark, tables_dir)
    cell_types = tables.cell_types
    trait_lookup = lookups.trait_links(
        tables["regulatory_evidence"], tables["rsid_crosswalk"]
    )
    targets_df = materialize(
        lookups.find_matched_variants(
            tables["block_variants"], VARIANT_COLUMNS, trait_lookup
        ),
        "targets",
    )
    profile_counts_df = (
        tables.coverage(cell_types)
        .slot_lists(targets_df, VARIANT_COLUMNS)
        .groupBy("slots")
        .count()
    )
    profile_counts_df = materialize(profile_counts_df, "kinds")

    num_targets = targets_df.count()
    num_covered = 0
    selected_slots = []
    panel_rows = []
    while len(panel_rows) < panel_size:
        best = (
            profile_counts_df.where(~F.arrays_overlap("slots", F.lit(selected_slots)))
            .select(F.explode("slots").alias("slot"), "count")
            .groupBy("slot")
            .agg(F.sum("count").alias("gain"))
            .orderBy(F.desc("gain"), "slot")
            .first()
        )
        if best is None:
            break
        num_covered += best.gain
        selected_slots.append(best.slot)
        panel_rows.append(
            (
                len(selected_slots),
                cell_types[best.slot],
                best.gain,
                num_covered,
                num_covered / num_targets,
            )
        )
    return create_local_df(
        spark,
        panel_rows,
        "pick int, track string, newly_covered bigint, total_covered bigint, covered_share double",
    )
