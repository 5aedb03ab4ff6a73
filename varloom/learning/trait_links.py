"""Prediction of trait-associated variants from overlaps, element classes and allele frequency."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.values import all_not_null
from varloom.learning import HELD_OUT_CHROMS
from varloom.learning.linear import LinearModel
from varloom.operators.context import CONSERVATION_FLAGS, annotate_variant_context
from varloom.operators.keyed import JoinSide
from varloom.operators.lookups import (
    max_evidence_lookup,
    max_frequency_lookup,
    with_variant_lookups,
)
from varloom.schema import LABEL_FLAGS, VARIANT_COLUMNS
from varloom.session import materialize
from varloom.sinks.outputs import Outputs
from varloom.sources.tables import Tables

# L2 penalty on standardised features, in pseudo-observations, so it weakens as the data grows.
PRIOR_ROWS = 10.0

# Frequencies are log-transformed and quantised to FREQUENCY_STEPS bins per order of magnitude.
# The transform flattens out below FREQUENCY_FLOOR.
FREQUENCY_FLOOR = 1e-4
FREQUENCY_STEPS = 8


def learn_qtl_probability(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression on QTL labels, and score all variants, labelled or not."""
    tables = Tables(spark, tables_dir)
    labels = max_evidence_lookup(
        tables["regulatory_evidence"], tables["rsid_crosswalk"], "qtl"
    )
    attributes_df = materialize(
        _build_variant_attributes(tables["block_variants"], tables, labels), "facts"
    )
    features_df = attributes_df.withColumns(_feature_columns())
    held_out = F.col("chrom").isin(*HELD_OUT_CHROMS)

    model = _fit(
        features_df.where(all_not_null("qtl") & ~held_out), list(_feature_columns())
    )
    model.save(Outputs(spark, output).table("qtl_model"))
    return features_df.select(
        *VARIANT_COLUMNS,
        F.col("qtl").alias("qtl_label"),
        held_out.alias("held_out"),
        _predict_probability(model),
    )


def score_variants(variants: DataFrame, tables: Tables, outputs: Outputs) -> DataFrame:
    """Score new variants with the model that ``learn_qtl_probability`` saved to ``outputs``."""
    model = LinearModel.load(outputs.table("qtl_model"))
    features_df = _build_variant_attributes(variants, tables).withColumns(
        _feature_columns()
    )
    return features_df.select(*VARIANT_COLUMNS, _predict_probability(model))


def _build_variant_attributes(
    variants: DataFrame, tables: Tables, *extra_lookups: JoinSide
) -> DataFrame:
    context = annotate_variant_context(
        variants,
        tables["track_intervals"],
        tables.cell_types,
        tables["regulatory_elements"],
    )
    frequencies = max_frequency_lookup(tables["allele_frequencies"], "af")
    return with_variant_lookups(
        JoinSide(context, like=variants), frequencies, *extra_lookups
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name. None uses the evidence that supplies the labels."""
    frequency = F.col("af")
    log_freq = F.log10(1 + frequency / FREQUENCY_FLOOR)
    features = {
        "log_open_cell_types": F.log1p("open_cell_types"),
        "log_frequency": F.coalesce(F.rint(log_freq * FREQUENCY_STEPS), F.lit(0))
        / FREQUENCY_STEPS,
        "frequency_unknown": frequency.isNull(),
        "in_element": F.greatest(*LABEL_FLAGS),
        **{flag: F.col(flag) for flag in (*CONSERVATION_FLAGS, *LABEL_FLAGS)},
    }
    return {name: value.cast("double") for name, value in features.items()}


def _fit(train_df: DataFrame, feature_cols: list[str]) -> LinearModel:
    """Fit a logistic regression on distinct rows weighted by count, as all features are discrete."""
    grouped_df = materialize(train_df.groupBy("qtl", *feature_cols).count(), "training")
    class_counts = dict(grouped_df.groupBy("qtl").sum("count").collect())
    positives = class_counts.get(True, 0)
    negatives = class_counts.get(False, 0)
    if not (positives and negatives):
        # Fall back to an intercept-only model: predict the only class, or 0.5 if there are no rows.
        return LinearModel(math.log((positives + 1e-3) / (negatives + 1e-3)))
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(grouped_df.withColumn("label", F.col("qtl").cast("double")))
    penalty = PRIOR_ROWS / (positives + negatives)
    model = LogisticRegression(regParam=penalty, tol=1e-5, weightCol="count").fit(
        assembled_df
    )
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(feature_cols, weights)))


def _predict_probability(model: LinearModel) -> Column:
    return (1 / (1 + F.exp(-model.value()))).alias("probability")
