"""Jobs that build a lookup table or join it onto the variants."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from varloom.operators import lookups
from varloom.sinks.outputs import Outputs
from varloom.sources.tables import Tables

EVIDENCE_TABLES = ("regulatory_evidence", "rsid_crosswalk")


def stored_keyed_evidence(tables: Tables, outputs: Outputs) -> DataFrame:
    """Return evidence keyed by variant id, rebuilding only if the evidence or crosswalk changed."""
    fingerprint = tables.fingerprint(*EVIDENCE_TABLES)
    build = partial(
        lookups.key_evidence, tables["regulatory_evidence"], tables["rsid_crosswalk"]
    )
    return outputs.table("keyed_evidence").refresh(fingerprint, build).read()


def stored_keyed_scores(tables: Tables, outputs: Outputs) -> DataFrame:
    """Return scores keyed by variant id, rebuilding only if the source scores changed."""
    fingerprint = tables.fingerprint("missense_scores")
    build = partial(lookups.key_scores, tables["missense_scores"])
    return outputs.table("keyed_scores").refresh(fingerprint, build).read()


def key_evidence_by_variant(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Store evidence keyed by variant id; all alleles of an rsid share that rsid's evidence."""
    return stored_keyed_evidence(Tables(spark, tables_dir), Outputs(spark, output))


def join_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join population frequencies onto variants, one row per match, defaulting to 1e-7."""
    tables = Tables(spark, tables_dir)
    return lookups.with_frequencies(
        tables["block_variants"], tables["allele_frequencies"]
    )


def join_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join evidence flags onto variants, one row per evidence match, defaulting to false."""
    tables = Tables(spark, tables_dir)
    evidence = tables["regulatory_evidence"]
    crosswalk = tables["rsid_crosswalk"]
    return lookups.with_evidence(tables["block_variants"], evidence, crosswalk)


def join_pathogenicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join predicted pathogenicity onto variants, one row per score, defaulting to 0."""
    tables = Tables(spark, tables_dir)
    keyed_scores = lookups.key_scores(tables["missense_scores"])
    return lookups.with_pathogenicity(tables["block_variants"], keyed_scores)
