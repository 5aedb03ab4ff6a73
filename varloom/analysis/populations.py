"""Analyses of allele frequency differences between populations. Nulls are never treated as zero."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.values import all_not_null, total
from varloom.operators.keyed import JoinSide
from varloom.operators.lookups import (
    max_frequency_lookup,
    presence_lookup,
    with_variant_lookups,
)
from varloom.schema import FREQUENCY_COLUMNS, POPULATIONS
from varloom.sources.tables import Tables

_FREQUENCY_COLUMN_BY_POPULATION = dict(zip(POPULATIONS, FREQUENCY_COLUMNS))


def population_differentiation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute Hudson's fixation index (Fst) per block and population pair, as a ratio of sums."""
    tables = Tables(spark, tables_dir)
    pair_stats = []
    for pop_a, pop_b in combinations(POPULATIONS, 2):
        p = _FREQUENCY_COLUMN_BY_POPULATION[pop_a]
        q = _FREQUENCY_COLUMN_BY_POPULATION[pop_b]
        fst = f"try_divide(sum(({p} - {q}) * ({p} - {q})), sum({p} * (1 - {q}) + {q} * (1 - {p})))"
        pair_stats.append(
            F.struct(
                F.lit(pop_a).alias("pop_a"),
                F.lit(pop_b).alias("pop_b"),
                F.expr(f"count({p}, {q})").alias("variant_ids"),
                F.expr(fst).alias("fst"),
            )
        )
    variants_side = JoinSide(
        tables["block_variants"].select("block_id", "variant_id"), "distinct"
    )
    frequency_lookup = max_frequency_lookup(
        tables["allele_frequencies"], *FREQUENCY_COLUMNS
    )
    return (
        with_variant_lookups(variants_side, frequency_lookup, how="inner")
        .groupBy("block_id")
        .agg(F.array(*pair_stats).alias("pairs"))
        .select("block_id", F.inline("pairs"))
        .where(F.col("variant_ids") > 0)
    )


def population_specific_variants(
    spark: SparkSession,
    tables_dir: str,
    common_from: float = 0.05,
    absent_below: float = 0.005,
) -> DataFrame:
    """Return the input variants that are common in one population and nearly absent in the rest."""
    tables = Tables(spark, tables_dir)
    max_af = F.greatest(*FREQUENCY_COLUMNS)
    population = F.coalesce(
        *(
            F.when(F.col(column) == max_af, name)
            for name, column in _FREQUENCY_COLUMN_BY_POPULATION.items()
        )
    )
    second_highest_af = F.sort_array(F.array(*FREQUENCY_COLUMNS), asc=False)[1]
    # Prefilter before joining: a qualifying variant must have a row in which it is common in one
    # population and below the absence threshold in any other that has a valid frequency.
    frequencies_df = tables["allele_frequencies"]
    num_common = _count_populations_at_least(common_from)
    num_present = _count_populations_at_least(absent_below)
    candidates_df = with_variant_lookups(
        JoinSide(
            frequencies_df.where((num_common >= 1) & (num_present <= 1)).select(
                "variant_id"
            ),
            "distinct",
        ),
        max_frequency_lookup(frequencies_df, *FREQUENCY_COLUMNS),
        presence_lookup(tables["block_variants"], "is_listed"),
        how="inner",
    )
    is_specific = (
        all_not_null(*FREQUENCY_COLUMNS)
        & (max_af >= common_from)
        & (second_highest_af < absent_below)
    )
    return candidates_df.where(is_specific).select(
        "variant_id",
        population.alias("population"),
        max_af.alias("own_frequency"),
        second_highest_af.alias("highest_other"),
    )


def _count_populations_at_least(min_frequency: float) -> Column:
    """Count the populations in each row with a valid frequency of at least ``min_frequency``."""
    conditions = (F.col(name).between(min_frequency, 1) for name in FREQUENCY_COLUMNS)
    return total(F.when(condition, 1).otherwise(0) for condition in conditions)
