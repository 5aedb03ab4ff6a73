"""Column expressions for identifiers and alleles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_id() -> Column:
    """Build the block ID for a manifest row, such as ``chr2_1000_9000``."""
    return _concat_id_parts("chrom", "start_pos", "end_pos")


def block_chrom() -> Column:
    """Extract the chromosome from a manifest ``block_id``."""
    suffix_length = "length(substring_index(block_id, '_', -2)) + 1"
    return F.expr(
        f"left(block_id, length(block_id) - ({suffix_length})) AS block_chrom"
    )


def build_variant_id(
    chrom: str = "chrom",
    pos: str = "pos",
    ref: str = "ref_allele",
    alt: str = "alt_allele",
) -> Column:
    """Build the standard variant ID, such as ``chr2_1500_A_G``; null if any part is null."""
    return _concat_id_parts(chrom, pos, ref, alt)


def is_acgt_allele(allele: str) -> Column:
    """Check that an allele is non-empty and contains only uppercase A, C, G and T."""
    return F.col(allele).rlike(r"\A[ACGT]+\z")


def trimmable_prefix_length(first: Column, second: Column) -> Column:
    """Return the common prefix length of two alleles, capped so each keeps at least one base."""
    max_length = F.least(F.length(first), F.length(second)) - 1
    matches = F.zip_with(
        F.split(first, ""), F.split(second, ""), lambda a, b: a.eqNullSafe(b)
    )
    first_mismatch = F.nullif(F.array_position(matches, False), F.lit(0))
    return (
        F.when(max_length > 0, F.least(first_mismatch - 1, max_length))
        .otherwise(0)
        .cast("int")
    )


def _concat_id_parts(*parts: str) -> Column:
    return F.expr(" || '_' || ".join(f"string({part})" for part in parts))
