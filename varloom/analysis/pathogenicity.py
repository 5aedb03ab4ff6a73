"""Analyses of the predicted pathogenicity of missense substitutions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.values import fill_null
from varloom.operators.keyed import JoinSide
from varloom.operators.lookups import (
    max_frequency_lookup,
    presence_lookup,
    filter_valid_scores,
    with_variant_lookups,
)
from varloom.operators.running import with_descending_cumulative_count
from varloom.schema import DEFAULT_FREQUENCY
from varloom.session import materialize
from varloom.sources.tables import Tables


def transcript_burden(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the possible and observed substitutions of each transcript.

    ``burden`` is the frequency-weighted sum of pathogenicity scores over observed substitutions.
    """
    tables = Tables(spark, tables_dir)
    substitutions_df = with_variant_lookups(
        JoinSide(filter_valid_scores(tables["missense_scores"], "transcript_id")),
        presence_lookup(tables["block_variants"], "is_listed"),
        max_frequency_lookup(tables["allele_frequencies"], "af"),
    )
    observed_frequency = F.when(F.col("is_listed"), fill_null("af", DEFAULT_FREQUENCY))
    score = F.col("score")
    frequency = F.col("frequency")
    return (
        substitutions_df.groupBy("variant_id", "transcript_id")
        .agg(
            F.max("am_pathogenicity").alias("score"),
            F.max(observed_frequency).alias("frequency"),
        )
        .groupBy("transcript_id")
        .agg(
            F.count("*").alias("possible"),
            F.count(frequency).alias("observed"),
            F.avg(score).alias("mean_possible"),
            F.avg(F.when(frequency.isNotNull(), score)).alias("mean_observed"),
            F.coalesce(F.sum(score * frequency), F.lit(0.0)).alias("burden"),
        )
    )


def pathogenicity_rank_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each substitution's exact genome-wide pathogenicity rank and its Phred-scaled value.

    Tied scores share the larger rank. A ``phred`` of 10 marks the top 10%, and 20 the top 1%.
    """
    scores_by_variant = filter_valid_scores(
        Tables(spark, tables_dir)["missense_scores"]
    ).groupBy("variant_id")
    scores_df = materialize(
        scores_by_variant.agg(F.max("am_pathogenicity").alias("am_pathogenicity")),
        "scores",
    )
    ranked_df, variant_count = with_descending_cumulative_count(
        scores_df, "am_pathogenicity", "score_rank"
    )
    phred = 10 * F.log10(F.lit(variant_count) / F.col("score_rank"))
    return ranked_df.select(
        "variant_id", "am_pathogenicity", "score_rank", phred.alias("phred")
    )
