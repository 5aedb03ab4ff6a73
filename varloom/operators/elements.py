"""Annotate variants with overlapping candidate regulatory elements and their classes."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.operators.intervals import (
    BLOCK_BIN_BITS,
    join_covering,
    filter_valid_intervals,
)
from varloom.operators.joins import join_listing
from varloom.operators.variants import compute_variant_spans
from varloom.schema import ELEMENT_LABELS, INTERVAL_COLUMNS, LABEL_FLAGS
from varloom.session import materialize

# "strict" excludes elements that overlap a block's first or last variant; "keep" includes them.
EdgePolicy = Literal["strict", "keep"]


def deduplicate_elements(elements: DataFrame) -> DataFrame:
    """Return one row per valid interval, with its sorted, distinct, non-null ``labels``."""
    return (
        filter_valid_intervals(elements)
        .groupBy(*INTERVAL_COLUMNS)
        .agg(F.sort_array(F.collect_set("ccre_label")).alias("labels"))
    )


def label_flags() -> list[Column]:
    """Return one non-null flag per standard element class, true if ``labels`` contains it."""
    return [
        F.expr(f"coalesce(array_contains(labels, '{label}'), false) AS {flag}")
        for label, flag in zip(ELEMENT_LABELS, LABEL_FLAGS)
    ]


def is_inside_span() -> Column:
    """True where the row's interval lies strictly inside the row's span."""
    return F.expr("start_pos > span_start AND end_pos < span_end")


def with_block_span(variants: DataFrame) -> DataFrame:
    """Add the variant span for each row's block and chromosome."""
    return join_listing(
        variants, compute_variant_spans(variants), ["block_id", "chrom"], "inner"
    )


def find_elements_inside_blocks(variants: DataFrame, elements: DataFrame) -> DataFrame:
    """Join each block to the distinct elements strictly inside its variant span."""
    spans = materialize(compute_variant_spans(variants), "spans").withColumnsRenamed(
        {"span_start": "start_pos", "span_end": "end_pos"}
    )
    element_starts = deduplicate_elements(elements).withColumnsRenamed(
        {"start_pos": "pos", "end_pos": "element_end"}
    )
    return (
        join_covering(element_starts, spans, bits=BLOCK_BIN_BITS)
        .where(F.col("element_end") < F.col("end_pos"))
        .selectExpr(
            "block_id", "chrom", "pos AS start_pos", "element_end AS end_pos", "labels"
        )
    )


def with_elements(
    variants: DataFrame, elements: DataFrame, edges: EdgePolicy
) -> DataFrame:
    """Left join to covering elements, adding ``element_start``, ``element_end`` and ``labels``.

    Each match produces one row. Unmatched rows appear once, with null bounds and empty labels.
    """
    if edges == "strict":
        variants = with_block_span(variants)
        condition = is_inside_span()
    elif edges == "keep":
        condition = None
    else:
        raise ValueError(f"unknown edge policy {edges!r}")
    return (
        join_covering(
            variants, deduplicate_elements(elements), "left", condition=condition
        )
        .withColumnsRenamed({"start_pos": "element_start", "end_pos": "element_end"})
        .withColumn("labels", F.expr("coalesce(labels, array())"))
        .drop("span_start", "span_end")
    )
