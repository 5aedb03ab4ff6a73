"""Variant-level tables and summaries, deduplicated so that each variant is counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.functions.values import ascii_upper, all_not_null, fill_null
from varloom.functions.variants import is_acgt_allele
from varloom.operators import lookups
from varloom.operators.context import CONSERVATION_FLAGS, annotate_variant_context
from varloom.operators.intervals import max_covering_value
from varloom.operators.joins import join_lookup
from varloom.operators.keyed import JoinSide
from varloom.operators.names import get_annotation_tracks, create_local_df
from varloom.schema import (
    ALLELE_CHANGE_COLUMNS,
    EVIDENCE_FLAGS,
    FREQUENCY_COLUMNS,
    LABEL_FLAGS,
    SITE_COLUMNS,
    VARIANT_COLUMNS,
)
from varloom.session import materialize
from varloom.sinks.outputs import Outputs
from varloom.sources.tables import Tables

_TRANSITIONS = ("AG", "GA", "CT", "TC")


def one_row_per_variant(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Build a table with one row per variant, aggregating conflicting values to avoid join fan-out.

    Numeric columns take the maximum valid value, and flags are true if set in any source row.
    """
    tables = Tables(spark, tables_dir)
    block_variants = tables["block_variants"]
    evidence = tables["regulatory_evidence"]
    variants = annotate_variant_context(
        block_variants,
        tables["track_intervals"],
        tables.cell_types,
        tables["regulatory_elements"],
    )
    annotated = lookups.with_variant_lookups(
        JoinSide(variants, like=block_variants),
        lookups.max_frequency_lookup(tables["allele_frequencies"], *FREQUENCY_COLUMNS),
        lookups.max_evidence_lookup(
            evidence, tables["rsid_crosswalk"], *EVIDENCE_FLAGS
        ),
        lookups.max_score_lookup(tables["missense_scores"]),
    ).select(
        *VARIANT_COLUMNS,
        "open_cell_types",
        *CONSERVATION_FLAGS,
        *map(lookups.filled_frequency, FREQUENCY_COLUMNS),
        *lookups.evidence_or_default(),
        lookups.pathogenicity_or_default(),
        *LABEL_FLAGS,
    )
    return Outputs(spark, output).table("one_row_per_variant").write(annotated).read()


def cell_type_specific_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find variants in open chromatin of exactly one cell type, with the max covering peak score."""
    tables = Tables(spark, tables_dir)
    num_cell_types = len(tables.cell_types)
    coverage = tables.coverage(get_annotation_tracks(tables.cell_types))
    # Slots are sorted, with cell types before conservation tracks.
    specific_variants = (
        coverage.slot_lists(tables["block_variants"], VARIANT_COLUMNS)
        .where(
            f"get(slots, 0) < {num_cell_types} AND (get(slots, 1) < {num_cell_types}) IS NOT TRUE"
        )
        .withColumn("is_conserved", F.array_max("slots") >= num_cell_types)
        .selectExpr(*VARIANT_COLUMNS, "slots[0] AS slot", "is_conserved")
    )
    specific_variants = materialize(coverage.named(specific_variants), "specific")
    peaks = tables["track_intervals"].where(~F.isnan("peak_score"))
    scores = max_covering_value(
        specific_variants, peaks, "peak_score", also_on=["track"]
    )
    return join_lookup(specific_variants, scores, SITE_COLUMNS).select(
        *VARIANT_COLUMNS,
        "track",
        F.col("peak_score").alias("best_peak_score"),
        "is_conserved",
    )


def neighbourhood_annotation_counts(
    spark: SparkSession, tables_dir: str, reach: int = 10_000
) -> DataFrame:
    """Count each site's total, open and conserved neighbours within ``reach`` bases in its block.

    Blocks are partitioned into position bins, and sites near a boundary are replicated into the
    adjacent bin.
    """
    tables = Tables(spark, tables_dir)
    sites = tables.open_or_conserved.flags(
        tables["block_variants"], ["block_id", *SITE_COLUMNS]
    )
    pos = F.col("pos")
    bin_bits = (16 * reach).bit_length()
    bins = F.sequence(
        F.shiftright(pos - reach, bin_bits), F.shiftright(pos + reach, bin_bits)
    )
    bin_window = Window.partitionBy("block_id", "chrom", "stretch").orderBy("pos")

    def count_neighbours(condition: Column) -> Column:
        # Two cumulative sums take constant time per row; a sliding frame is recomputed for each row.
        indicator = condition.cast("int")
        sum_through_end = F.sum(indicator).over(
            bin_window.rangeBetween(Window.unboundedPreceding, reach)
        )
        sum_before_start = F.sum(indicator).over(
            bin_window.rangeBetween(Window.unboundedPreceding, -reach - 1)
        )
        return (
            sum_through_end - F.coalesce(sum_before_start, F.lit(0)) - indicator
        ).cast("int")

    counts = {
        "neighbours": count_neighbours(F.lit(True)),
        "open_neighbours": count_neighbours(F.col("is_open")),
        "conserved_neighbours": count_neighbours(F.col("is_conserved")),
    }
    return (
        sites.withColumn("stretch", F.explode(bins))
        .withColumns(counts)
        .where(F.col("stretch") == F.shiftright(pos, bin_bits))
        .select("block_id", *SITE_COLUMNS, *counts)
    )


def block_annotation_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count variants and their main annotations per block, per chromosome and genome-wide.

    A variant that appears in two blocks counts in both, but only once at the coarser grains.
    """
    tables = Tables(spark, tables_dir)
    block_variants = tables["block_variants"]
    flagged_variants = (tables.open_or_conserved + tables.in_element).flags(
        block_variants, ["block_id", *VARIANT_COLUMNS]
    )
    scored_lookup = lookups.presence_lookup(
        lookups.filter_valid_scores(tables["missense_scores"]), "is_scored"
    )
    # A variant has at most one row per block here; only its first row counts at coarser grains.
    variant_window = Window.partitionBy("pos", "chrom", "variant_id").orderBy(
        "block_id"
    )
    counts = {
        "variants": F.count("*"),
        "open_variants": F.count_if("is_open"),
        "conserved_variants": F.count_if("is_conserved"),
        "element_variants": F.count_if("in_element"),
        "scored_variants": F.count_if("is_scored"),
    }
    genome_placeholder = create_local_df(
        spark, [("genome", "*", "*")], "grain string, chrom string, block_id string"
    )
    grains_sql = (
        "stack(3, 'block', chrom, block_id, 'chrom', chrom, '*', 'genome', '*', '*')"
    )
    return (
        lookups.with_variant_lookups(
            JoinSide(flagged_variants, like=block_variants), scored_lookup
        )
        .withColumn("is_first", F.row_number().over(variant_window) == 1)
        .groupBy("chrom", "block_id", "is_first")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .selectExpr(f"{grains_sql} AS (grain, chrom, block_id)", "is_first", *counts)
        .where(F.col("is_first") | (F.col("grain") == "block"))
        .unionByName(genome_placeholder, allowMissingColumns=True)
        .groupBy(*genome_placeholder.columns)
        .agg(*(F.sum(fill_null(name, 0)).alias(name) for name in counts))
    )


def variant_density_windows(
    spark: SparkSession, tables_dir: str, width: int = 100_000
) -> DataFrame:
    """Count variants by type in windows of ``width`` bases. An unusual ``ts_tv`` suggests bad calls."""
    variants = Tables(spark, tables_dir)["block_variants"]
    ref = F.col("ref_allele")
    alt = F.col("alt_allele")
    has_acgt_alleles = is_acgt_allele("ref_allele") & is_acgt_allele("alt_allele")
    is_snv = (
        has_acgt_alleles & (F.length(ref) == 1) & (F.length(alt) == 1) & (ref != alt)
    )
    is_transition = is_snv & F.concat(ref, alt).isin(*_TRANSITIONS)
    start = F.col("pos") - 1
    return (
        variants.where(all_not_null(*ALLELE_CHANGE_COLUMNS) & (F.col("pos") >= 1))
        .select(
            *SITE_COLUMNS,
            ascii_upper(ref).alias("ref_allele"),
            ascii_upper(alt).alias("alt_allele"),
        )
        .distinct()
        .groupBy("chrom", (start - start % width).alias("window_start"))
        .agg(
            F.count("*").alias("variants"),
            F.count_if(is_transition).alias("transitions"),
            F.count_if(is_snv & ~is_transition).alias("transversions"),
            F.count_if(has_acgt_alleles & (F.length(ref) != F.length(alt))).alias(
                "indels"
            ),
        )
        .withColumn("ts_tv", F.try_divide("transitions", "transversions"))
    )
