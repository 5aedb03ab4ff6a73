"""Size-limited, stratified samples of labelled texts for training the classifiers.

Sampling is hash-based, so the result is deterministic and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.errors import InputError

# A model stores weights per label. Higher cardinality indicates that the wrong column was passed.
MAX_LABELS = 256


def sample_by_label(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> tuple[DataFrame, dict]:
    """Sample up to ``rows_per_label`` document ids per label.

    Returns the ``(label, text, lot)`` sample, where ``lot`` is a pseudorandom sort key, and the
    total number of distinct ids per label.

    ``labels`` has the columns ``doc_id`` and ``label``; rows with a null in either are dropped.
    Ids duplicated in either table count once per label and use their maximum ``text`` value.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    label_counts = dict(labels.groupBy("label").count().take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise InputError(f"there are more than {MAX_LABELS} different labels")

    # Downsample each label to about twice its quota first, so frequent labels do not cause skew.
    rates = (
        (label, (2 * rows_per_label + 64) / count)
        for label, count in label_counts.items()
    )
    rate = (
        F.create_map(*map(F.lit, chain(*rates)))[F.col("label")]
        if label_counts
        else F.lit(0)
    )
    hashed = labels.withColumn("lot", F.xxhash64("doc_id") / 2.0**64 + 0.5)
    sampled = take_within_budget(hashed.where(F.col("lot") <= rate), rows_per_label)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    texts = texts.groupBy(*sampled.columns).agg(F.max("text").alias("text"))
    return (
        texts.select("label", "text", F.xxhash64("lot", "text").alias("lot")),
        label_counts,
    )


def take_within_budget(df: DataFrame, budget: int, cost: Column | int = 1) -> DataFrame:
    """Return each label's first rows by ``lot`` whose cumulative cost is at most ``budget``."""
    window = (
        Window.partitionBy("label")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.where(F.lit(cost) <= budget)
        .withColumn("spent", F.sum(F.lit(cost)).over(window))
        .where(F.col("spent") <= budget)
        .drop("spent")
    )


def select_quality_labels(labels: DataFrame) -> DataFrame:
    """Return ``(doc_id, label)`` for the rows whose ``quality`` is 0 or 1."""
    label = F.col("quality").cast("int")
    return labels.where(label.isin(0, 1)).select("doc_id", label.alias("label"))


def compute_population_weights(
    labels: np.ndarray, label_counts: Mapping[int, int]
) -> np.ndarray:
    """Return sample weights with mean 1 that restore the population's 0/1 class proportions."""
    population = np.array([label_counts.get(0, 0), label_counts.get(1, 0)])
    weights = population[labels] / np.bincount(labels, minlength=2)[labels]
    return weights * len(weights) / max(weights.sum(), 1)
