"""Jobs that enrich blocks with frequencies, evidence, pathogenicity and element classes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from varloom.errors import InputError
from varloom.operators.elements import EdgePolicy
from varloom.operators.enrichment import EnrichmentSources, enrich
from varloom.operators.lookups import evidence_versions, key_scores
from varloom.operators.names import collect_distinct_names
from varloom.operators.variants import as_intervals, filter_by_blocks
from varloom.plans.overlaps import load_listed_variants
from varloom.session import materialize
from varloom.sinks.layout import count_type, with_track_columns
from varloom.sinks.outputs import Outputs
from varloom.sources.annotated_bed import AnnotatedBeds
from varloom.sources.lookup_files import read_frequency_files
from varloom.sources.tables import Tables


def enrich_blocks(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    blocks: Iterable[str] | None = None,
    edges: EdgePolicy = "strict",
    frequency_prefix: str | None = None,
) -> DataFrame:
    """Enrich ``blocks`` (default: all manifest blocks) and write each sorted by start position.

    Each block's result is independent of the other blocks, and unselected blocks are not modified.
    If ``frequency_prefix`` is set, frequencies are read from per-chromosome files, not the table.
    """
    tables = Tables(spark, tables_dir)
    if frequency_prefix:
        chroms = collect_distinct_names(tables["ld_blocks"], "chrom")
        frequencies = read_frequency_files(spark, frequency_prefix, chroms)
        tables = Tables(spark, tables_dir, allele_frequencies=frequencies)
    selected_blocks = _resolve_blocks(tables, blocks)
    enriched_df = _enrich_and_sort(
        load_listed_variants(tables, selected_blocks), tables, edges
    )
    return _store(enriched_df, selected_blocks, Outputs(spark, output))


def enrich_annotated_beds(
    spark: SparkSession,
    tables_dir: str,
    bed_paths: Iterable[str],
    output: str | None = None,
    pattern: str | None = None,
    edges: EdgePolicy = "strict",
) -> DataFrame:
    """Like ``enrich_blocks``, but for the manifest blocks found in existing annotated BED files.

    Their counts are written as one column per track, after the variant columns.
    """
    tables = Tables(spark, tables_dir)
    annotated_beds = AnnotatedBeds(spark, bed_paths, pattern)
    selected_blocks = sorted(annotated_beds.blocks & set(tables.blocks))
    variants = (
        annotated_beds.with_overlaps()
        .drop("start_pos")
        .withColumnRenamed("end_pos", "pos")
    )
    variants = materialize(filter_by_blocks(variants, selected_blocks), "variants")
    enriched_df = annotated_beds.with_counts(_enrich_and_sort(variants, tables, edges))
    wide_df = with_track_columns(
        enriched_df, "alt_allele", annotated_beds.tracks, count_type(variants)
    )
    return _store(wide_df, selected_blocks, Outputs(spark, output))


def _resolve_blocks(tables: Tables, blocks: Iterable[str] | None) -> list[str]:
    if blocks is None:
        return tables.blocks
    selected_blocks = set(blocks)
    if unknown_blocks := sorted(selected_blocks.difference(tables.blocks)):
        raise InputError(f"the manifest lacks the blocks: {', '.join(unknown_blocks)}")
    return sorted(selected_blocks)


def _enrich_and_sort(
    variants: DataFrame, tables: Tables, edges: EdgePolicy
) -> DataFrame:
    sources = EnrichmentSources(
        frequencies=tables["allele_frequencies"],
        evidence=evidence_versions(
            tables["regulatory_evidence"], tables["rsid_crosswalk"]
        ),
        keyed_scores=key_scores(tables["missense_scores"]),
        elements=tables["regulatory_elements"],
    )
    enriched_df, tiling = enrich(variants, sources, edges)
    return as_intervals(tiling.in_order(tiling.distribute(enriched_df)))


def _store(df: DataFrame, blocks: list[str], outputs: Outputs) -> DataFrame:
    return outputs.partitioned("blocks").replace(df, dict.fromkeys(blocks)).read(blocks)
