"""Imputation of one population's allele frequency from the other populations."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.values import null_outside_unit_range, all_not_null
from varloom.learning import HELD_OUT_CHROMS
from varloom.learning.linear import LinearModel
from varloom.schema import FREQUENCY_COLUMNS, FREQUENCY_PREFIX
from varloom.session import materialize
from varloom.sources.tables import Tables

# L2 penalty that shrinks the model towards the unweighted mean. Only matters with very few rows.
RIDGE = 0.05


def learn_missing_frequency(
    spark: SparkSession, tables_dir: str, population: str = "amr"
) -> DataFrame:
    """Predict the ``population`` frequency for each variant ID with data in all other populations.

    An admixed population is approximately a mixture of the others, so the model is linear.
    """
    frequencies = Tables(spark, tables_dir)["allele_frequencies"]
    target_col = FREQUENCY_PREFIX + population
    feature_cols = [name for name in FREQUENCY_COLUMNS if name != target_col]
    variants = materialize(
        frequencies.where(all_not_null("variant_id"))
        .groupBy("variant_id")
        .agg(
            F.bool_or(F.col("chrom").isin(*HELD_OUT_CHROMS)).alias("held_out"),
            *(
                F.max(null_outside_unit_range(name)).alias(name)
                for name in FREQUENCY_COLUMNS
            ),
        )
        .where(all_not_null(*feature_cols)),
        "frequencies",
    )
    model = fit_mixture(
        variants.where(all_not_null(target_col) & ~F.col("held_out")),
        feature_cols,
        target_col,
    )
    predicted = F.least(F.greatest(model.value(), F.lit(0.0)), F.lit(1.0))
    return variants.select(
        "variant_id",
        F.col(target_col).alias(f"known_{population}"),
        "held_out",
        predicted.alias(f"predicted_{population}"),
    )


def fit_mixture(
    train_df: DataFrame, feature_cols: list[str], target_col: str
) -> LinearModel:
    """Fit a ridge regression in one aggregation pass. Empty input yields the unweighted mean."""
    columns = [*feature_cols, target_col]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = train_df.agg(
        *(F.sum(F.col(columns[i]) * F.col(columns[j])) for i, j in pairs)
    ).first()
    gram_matrix = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums):
        gram_matrix[i, j] = gram_matrix[j, i] = value or 0.0
    weights = np.linalg.solve(
        gram_matrix[:-1, :-1] + RIDGE * np.eye(len(feature_cols)),
        gram_matrix[:-1, -1] + RIDGE / len(feature_cols),
    )
    return LinearModel(0.0, dict(zip(feature_cols, weights.tolist())))
