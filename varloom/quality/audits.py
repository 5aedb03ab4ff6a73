"""Audits of where annotation rules apply defaults, fan out rows or drop information."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.functions.values import all_not_null, fill_null
from varloom.operators import lookups
from varloom.operators.coverage import Coverage
from varloom.operators.elements import is_inside_span, with_block_span
from varloom.operators.intervals import join_covering
from varloom.operators.joins import join_lookup
from varloom.operators.keyed import JoinSide
from varloom.operators.sweeps import count_interval_overlaps
from varloom.operators.variants import select_distinct_non_null, filter_valid_variants
from varloom.schema import (
    ELEMENT_LABELS,
    INTERVAL_COLUMNS,
    SITE_COLUMNS,
    VARIANT_COLUMNS,
)
from varloom.session import materialize
from varloom.sources.tables import Tables


def lookup_match_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the variant ids that match each lookup table, per block.

    Defaults look like measured values in annotated output, which hides low match rates.
    """
    tables = Tables(spark, tables_dir)
    crosswalk_df = tables["rsid_crosswalk"].where(all_not_null("rsid"))
    evidence_df = tables["regulatory_evidence"].withColumn("with_evidence", F.lit(True))
    match_flags_df = lookups.with_variant_lookups(
        JoinSide(tables["block_variants"].select("block_id", "variant_id"), "distinct"),
        lookups.presence_lookup(tables["allele_frequencies"], "with_frequency"),
        lookups.presence_lookup(crosswalk_df, "with_rsid"),
        lookups.max_evidence_lookup(evidence_df, crosswalk_df, "with_evidence"),
        lookups.presence_lookup(
            lookups.key_scores(tables["missense_scores"]), "with_score"
        ),
    )
    flag_columns = match_flags_df.drop("block_id", "variant_id").columns
    return (
        match_flags_df.groupBy("block_id")
        .agg(
            F.count("variant_id").alias("variant_ids"),
            *(F.count(name).alias(name) for name in flag_columns),
            (F.count("variant_id") - F.count(F.coalesce(*flag_columns))).alias(
                "with_nothing"
            ),
        )
        .withColumn("frequency_rate", F.try_divide("with_frequency", "variant_ids"))
    )


def lookup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find variants that fan out to multiple annotated rows, with match counts per source."""
    tables = Tables(spark, tables_dir)
    variants_df = tables["block_variants"]
    evidence_df = tables["regulatory_evidence"]
    version_lookups = {
        "frequency_versions": JoinSide(tables["allele_frequencies"], "distinct"),
        "evidence_versions": lookups.evidence_versions(
            evidence_df, tables["rsid_crosswalk"]
        ),
        "score_versions": lookups.score_versions(
            lookups.key_scores(tables["missense_scores"])
        ),
    }
    elements_df = select_distinct_non_null(
        tables["regulatory_elements"], *INTERVAL_COLUMNS
    )
    element_counts_df = Coverage.of_all(elements_df, "covering_elements").totals(
        variants_df, VARIANT_COLUMNS
    )
    count_lookups = (
        replace(side, counted_as=name) for name, side in version_lookups.items()
    )
    count_columns = [*version_lookups, "covering_elements"]
    return (
        lookups.with_variant_lookups(
            JoinSide(element_counts_df, like=variants_df), *count_lookups
        )
        .select(
            *VARIANT_COLUMNS,
            *(fill_null(name, 0).cast("int").alias(name) for name in count_columns),
        )
        .where(F.greatest(*count_columns) > 1)
    )


def edge_label_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the labels that variants lose because elements at block boundaries are excluded."""
    tables = Tables(spark, tables_dir)
    elements_df = tables["regulatory_elements"].where(
        F.col("ccre_label").isin(*ELEMENT_LABELS)
    )
    # Only variants within the maximum element length of a boundary can be affected.
    max_length = (
        elements_df.agg(F.max(F.col("end_pos") - F.col("start_pos"))).first()[0] or 0
    )
    near_boundary_df = with_block_span(
        filter_valid_variants(tables["block_variants"])
    ).where(f"pos - span_start <= {max_length} OR span_end - pos <= {max_length}")
    variants_df = materialize(
        near_boundary_df.drop("ref_allele", "alt_allele").distinct(), "near-edge"
    )
    block_site_keys = ["block_id", *SITE_COLUMNS]
    # After aggregation, each site has at most one row per standard label.
    lost_labels_df = (
        join_covering(
            variants_df.drop("variant_id").distinct(),
            select_distinct_non_null(elements_df, *INTERVAL_COLUMNS, "ccre_label"),
        )
        .groupBy(*block_site_keys, "ccre_label")
        .agg(F.bool_or(is_inside_span()).alias("kept"))
        .withColumn(
            "loses_all", ~F.bool_or("kept").over(Window.partitionBy(*block_site_keys))
        )
        .where(~F.col("kept"))
    )
    return join_lookup(variants_df, lost_labels_df, block_site_keys, "inner").select(
        "block_id", *VARIANT_COLUMNS, "ccre_label", "loses_all"
    )


def indel_span_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return full-span and first-base overlap counts for each multi-base ``ref_allele``.

    Annotation uses only the first base, so the difference is the number of overlaps it misses.
    """
    tables = Tables(spark, tables_dir)
    multi_base_df = tables["block_variants"].where(F.length("ref_allele") > 1)
    start = F.col("pos") - 1
    bounds = {"start_pos": start, "end_pos": start + F.length("ref_allele")}
    variants_df = select_distinct_non_null(
        multi_base_df, *VARIANT_COLUMNS, "ref_allele"
    ).withColumns(bounds)
    variants_df = materialize(variants_df, "longer")
    coverage = tables.coverage(tables.tracks)
    counts_df = join_lookup(
        variants_df,
        count_interval_overlaps(variants_df, coverage),
        INTERVAL_COLUMNS,
        "inner",
    )
    return coverage.named(counts_df).selectExpr(
        *VARIANT_COLUMNS,
        "ref_allele",
        "track",
        "int(count) AS span_count",
        "int(first_base_count) AS anchor_count",
    )
