"""Enrich variants with frequencies, evidence, pathogenicity and element classes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from varloom.functions.values import quoted
from varloom.functions.variants import block_chrom
from varloom.operators import lookups
from varloom.operators.elements import EdgePolicy, label_flags, with_elements
from varloom.operators.keyed import KeyedJoin, JoinSide
from varloom.operators.tiling import Tiling
from varloom.session import materialize, run_concurrently


@dataclass(frozen=True)
class EnrichmentSources:
    """Source tables for enrichment. ``evidence`` is built by ``lookups.evidence_versions``."""

    frequencies: DataFrame
    evidence: JoinSide
    keyed_scores: DataFrame
    elements: DataFrame


def enrich(
    variants: DataFrame,
    sources: EnrichmentSources,
    edges: EdgePolicy,
    tiling: Tiling | None = None,
) -> tuple[DataFrame, Tiling]:
    """Annotate valid rows of manifest blocks and return them with a tiling for per-block writes.

    Each variant gets one row per combination of distinct matches across the sources. Frequencies
    match only on the chromosome of the variant's block. Sources are deduplicated individually, so
    duplicates cause no join fan-out and the wide result needs no ``distinct``. Pass ``tiling`` to
    reuse an existing partitioning plan for the variants.
    """
    input_columns = [quoted(name) for name in variants.columns]
    labelled, tiling = run_concurrently(
        variants.sparkSession,
        lambda: with_elements(variants, sources.elements, edges),
        lambda: tiling or Tiling(variants, "block_id"),
    )
    frequencies = lookups.frequency_versions(sources.frequencies).rows
    joined = KeyedJoin(
        "variant_id",
        JoinSide(
            labelled.select(*input_columns, block_chrom(), "labels"),
            "distinct",
            like=variants,
        ),
        sources.evidence,
        lookups.score_versions(sources.keyed_scores),
        JoinSide(
            frequencies.withColumnRenamed("chrom", "block_chrom"),
            "distinct",
            also_on=["block_chrom"],
        ),
    )
    enriched = joined.rows.select(
        *input_columns,
        *lookups.reported_frequencies(sources.frequencies, "block_chrom"),
        *lookups.evidence_or_default(),
        lookups.pathogenicity_or_default(),
        *label_flags(),
    )
    if joined.multiplies:
        enriched = materialize(enriched, "enriched")
        tiling = Tiling(enriched, "block_id")
    return enriched, tiling
