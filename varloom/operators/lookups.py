"""Lookups by variant id: allele frequencies, regulatory evidence and pathogenicity.

Each source can be used in three ways. ``with_*`` joins every match, so rows can fan out.
``*_versions`` returns the distinct records for each variant. ``max_*_lookup`` aggregates to one
record per variant, for use with ``with_variant_lookups``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.values import (
    null_outside_unit_range,
    all_not_null,
    is_in,
    fill_null,
    quoted,
)
from varloom.functions.variants import build_variant_id
from varloom.operators.keyed import KeyedJoin, JoinSide
from varloom.schema import (
    ALLELE_CHANGE_COLUMNS,
    DEFAULT_FREQUENCY,
    DEFAULT_PATHOGENICITY,
    EVIDENCE_FLAGS,
    FREQUENCY_PREFIX,
)
from varloom.session import materialize

# Optional metadata key on a population column, listing the chromosomes whose file lacks the column.
UNMEASURED_ON = "unmeasured_on"


def get_population_columns(frequencies: DataFrame) -> list[str]:
    """Return the per-population frequency column names, matched by prefix, in source order."""
    return [
        name
        for name in frequencies.columns
        if name.lower().startswith(FREQUENCY_PREFIX)
    ]


def narrow_frequency(name: str) -> Column:
    """Cast a frequency column to single precision."""
    return F.expr(f"float({quoted(name)}) AS {quoted(name)}")


def filled_frequency(name: str) -> Column:
    """Cast a frequency column to float and fill nulls with the default, preserving 0 and NaN."""
    column = quoted(name)
    return F.expr(f"coalesce(float({column}), float({DEFAULT_FREQUENCY})) AS {column}")


def reported_frequencies(frequencies: DataFrame, chrom: str) -> list[Column]:
    """Return each population column with defaults filled, or null if the ``chrom`` file lacks it."""

    def mask_unmeasured(name: str) -> Column:
        unmeasured_chroms = frequencies.schema[name].metadata.get(UNMEASURED_ON, [])
        return F.when(~is_in(chrom, unmeasured_chroms), filled_frequency(name)).alias(
            name
        )

    return list(map(mask_unmeasured, get_population_columns(frequencies)))


def evidence_or_default() -> list[Column]:
    return [fill_null(flag, False) for flag in EVIDENCE_FLAGS]


def pathogenicity_or_default() -> Column:
    return fill_null("am_pathogenicity", DEFAULT_PATHOGENICITY)


def key_evidence(evidence: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add variant ids to evidence by joining the crosswalk on rsid, one row per matching pair.

    All columns are kept. Conflicting column names are suffixed with their source.
    """
    evidence = evidence.withColumnRenamed("variant_id", "variant_id_evidence")
    used_names = {name.lower() for name in evidence.columns} - {"rsid"}
    renames = {
        name: f"{name}_crosswalk"
        for name in crosswalk.columns
        if name.lower() in used_names
    }
    crosswalk = crosswalk.withColumnsRenamed(renames)
    joined = KeyedJoin(
        "rsid", JoinSide(crosswalk), JoinSide(evidence), how="inner"
    ).rows
    return joined.select(
        *map(quoted, evidence.columns + crosswalk.drop("rsid").columns)
    )


def key_scores(scores: DataFrame) -> DataFrame:
    """Add the variant id to each scored substitution."""
    return scores.select(
        *ALLELE_CHANGE_COLUMNS,
        "am_pathogenicity",
        build_variant_id().alias("variant_id"),
    )


def filter_valid_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Return ``(columns..., variant_id, am_pathogenicity)`` for complete rows scored in [0, 1]."""
    valid = scores.where(
        all_not_null(*columns, *ALLELE_CHANGE_COLUMNS)
        & F.expr("am_pathogenicity BETWEEN 0 AND 1")
    )
    return valid.select(
        *columns, build_variant_id().alias("variant_id"), "am_pathogenicity"
    )


def with_frequencies(variants: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Left join population frequencies, keeping every match and filling nulls with the default."""
    populations = get_population_columns(frequencies)
    lookup = JoinSide(
        frequencies.select("variant_id", *map(narrow_frequency, populations))
    )
    return _with_lookup_columns(
        variants, lookup, [filled_frequency(name) for name in populations]
    )


def with_evidence(
    variants: DataFrame, evidence: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Left join evidence flags via the crosswalk, keeping every match and defaulting to false."""
    id_mapping = crosswalk.select("rsid", "variant_id")
    flags = evidence.select("rsid", *EVIDENCE_FLAGS)
    rsid_join = KeyedJoin("rsid", JoinSide(id_mapping), JoinSide(flags), how="inner")
    lookup = JoinSide(
        rsid_join.rows.drop("rsid"), like=None if rsid_join.multiplies else id_mapping
    )
    return _with_lookup_columns(variants, lookup, evidence_or_default())


def with_pathogenicity(variants: DataFrame, keyed_scores: DataFrame) -> DataFrame:
    """Left join pathogenicity scores, keeping every match and filling nulls with the default."""
    lookup = JoinSide(keyed_scores.select("variant_id", "am_pathogenicity"))
    return _with_lookup_columns(variants, lookup, [pathogenicity_or_default()])


def _with_lookup_columns(
    variants: DataFrame, lookup: JoinSide, lookup_columns: Sequence[Column]
) -> DataFrame:
    joined = KeyedJoin("variant_id", JoinSide(variants), lookup).rows
    return joined.select(*map(quoted, variants.columns), *lookup_columns)


def frequency_versions(frequencies: DataFrame) -> JoinSide:
    """Return the distinct source rows for each variant id.

    Rows are deduplicated after every column with the frequency prefix anywhere in its name has been
    cast to float and had its nulls filled. Rows that differ only in another column, such as the
    allele count, remain separate versions. Those columns are renamed to avoid collisions with the
    variant columns.
    """
    preserved_names = {
        "variant_id",
        "chrom",
        *map(str.lower, get_population_columns(frequencies)),
    }
    dedup_columns = []
    for index, name in enumerate(frequencies.columns):
        value = (
            filled_frequency(name)
            if FREQUENCY_PREFIX in name.lower()
            else F.col(quoted(name))
        )
        dedup_columns.append(
            value if name.lower() in preserved_names else value.alias(f"_detail{index}")
        )
    return JoinSide(frequencies.select(*dedup_columns), "distinct")


def evidence_versions(
    evidence: DataFrame, crosswalk: DataFrame | None = None
) -> JoinSide:
    """Return the distinct flag combinations for each variant id.

    ``crosswalk`` can be omitted if the evidence is already keyed by variant id.
    """
    if crosswalk is None:
        return JoinSide(
            evidence.select("variant_id", *evidence_or_default()), "distinct"
        )
    return _rekey_by_variant_id(
        crosswalk, JoinSide(evidence.select("rsid", *evidence_or_default()), "distinct")
    )


def score_versions(keyed_scores: DataFrame) -> JoinSide:
    """Return the distinct scores for each variant id."""
    return JoinSide(
        keyed_scores.select("variant_id", pathogenicity_or_default()), "distinct"
    )


def max_frequency_lookup(frequencies: DataFrame, *columns: str) -> JoinSide:
    """Return the maximum valid value of each column per variant id, or null if there is none."""
    valid_columns = (null_outside_unit_range(name).alias(name) for name in columns)
    return JoinSide(frequencies.select("variant_id", *valid_columns), "greatest")


def max_score_lookup(scores: DataFrame) -> JoinSide:
    """Return the maximum valid pathogenicity score for each variant id that has one."""
    return JoinSide(filter_valid_scores(scores), "greatest")


def max_evidence_lookup(
    evidence: DataFrame, crosswalk: DataFrame, *columns: str | Column
) -> JoinSide:
    """Return the maximum of each of ``columns`` per variant id with matching evidence.

    A flag is true if any row is true, otherwise false if any row is false, otherwise null.
    """
    return _rekey_by_variant_id(
        crosswalk, JoinSide(evidence.select("rsid", *columns), "greatest")
    )


def trait_links(evidence: DataFrame, crosswalk: DataFrame) -> JoinSide:
    """Return ``(variant_id, qtl)`` for the ids linked to a trait by at least one evidence row."""
    return max_evidence_lookup(evidence.where("qtl"), crosswalk, "qtl")


def presence_lookup(df: DataFrame, name: str) -> JoinSide:
    """Build a lookup with a flag ``name`` that is true for every variant id in ``df``."""
    return JoinSide(df.selectExpr("variant_id", f"true AS {name}"), "greatest")


def with_variant_lookups(
    variants: JoinSide, *lookups: JoinSide, how: str = "left"
) -> DataFrame:
    """Join the columns of ``lookups``, each of which has one row per variant id."""
    return KeyedJoin("variant_id", variants, *lookups, how=how).rows


def find_matched_variants(
    variants: DataFrame, columns: Sequence[str], lookup: JoinSide
) -> DataFrame:
    """Inner join the distinct non-null variant ``columns`` to ``lookup``, expecting few matches."""
    # Materialize the lookup so its size is known and it can filter the variants before the shuffle.
    materialized_lookup = JoinSide(materialize(lookup.rows, "answers"), lookup.keep)
    distinct_variants = JoinSide(
        variants.where(all_not_null(*columns)).select(*columns), "distinct"
    )
    joined = KeyedJoin(
        "variant_id", materialized_lookup, distinct_variants, how="inner"
    ).rows
    return joined.select(*columns, *materialized_lookup.rows.drop("variant_id").columns)


def _rekey_by_variant_id(crosswalk: DataFrame, rsid_lookup: JoinSide) -> JoinSide:
    """Rekey a lookup by variant id, reducing it per rsid first so duplicates never fan out."""
    id_mapping = crosswalk.select("rsid", "variant_id").where(
        all_not_null("variant_id")
    )
    joined = KeyedJoin("rsid", rsid_lookup, JoinSide(id_mapping), how="inner").rows
    return JoinSide(
        joined.drop("rsid"), rsid_lookup.keep, like=id_mapping.select("variant_id")
    )
