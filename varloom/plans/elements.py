"""Jobs that join regulatory elements to blocks and variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.operators.elements import (
    deduplicate_elements,
    find_elements_inside_blocks,
    label_flags,
    with_elements,
)
from varloom.operators.variants import (
    filter_valid_variants,
    compute_variant_spans,
    with_block_bounds,
)
from varloom.schema import INTERVAL_COLUMNS, LIST_FIELDS
from varloom.sources.tables import Tables

_JOINED_COLUMNS = ("block_id", *LIST_FIELDS, "element_start", "element_end")


def block_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each block's variant span per chromosome and check it against the manifest bounds.

    Spans determine which elements are used, so a single outlier variant can affect a whole block.
    """
    tables = Tables(spark, tables_dir)
    spans = compute_variant_spans(
        filter_valid_variants(tables["block_variants"]),
        F.count("*").alias("variant_rows"),
        F.count_distinct("pos").alias("sites"),
    )
    in_manifest = F.col("block_chrom").isNotNull()
    inside_bounds = (
        in_manifest
        & (F.col("block_chrom") == F.col("chrom"))
        & (F.col("block_start") <= F.col("span_start"))
        & (F.col("span_end") <= F.col("block_end"))
    )
    return with_block_bounds(spans, tables["ld_blocks"]).select(
        *spans.columns,
        in_manifest.alias("is_listed"),
        inside_bounds.alias("inside_bounds"),
    )


def pivot_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all deduplicated regulatory elements with one flag column per standard class."""
    elements = Tables(spark, tables_dir)["regulatory_elements"]
    return deduplicate_elements(elements).select(*INTERVAL_COLUMNS, *label_flags())


def block_element_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the elements eligible for annotating each block: those strictly inside its span."""
    tables = Tables(spark, tables_dir)
    variants = filter_valid_variants(tables["block_variants"])
    block_elements = find_elements_inside_blocks(
        variants, tables["regulatory_elements"]
    )
    return block_elements.select("block_id", *INTERVAL_COLUMNS, *label_flags())


def join_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each valid variant to every overlapping element strictly inside its block's span.

    Returns the matches that determine an annotation's class flags, with each element's bounds.
    """
    tables = Tables(spark, tables_dir)
    variants = filter_valid_variants(tables["block_variants"])
    joined_df = with_elements(variants, tables["regulatory_elements"], edges="strict")
    return joined_df.select(*_JOINED_COLUMNS, *label_flags())


def join_elements_keep_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each variant to every overlapping element, so its flags do not depend on its block."""
    tables = Tables(spark, tables_dir)
    joined_df = with_elements(
        tables["block_variants"], tables["regulatory_elements"], edges="keep"
    )
    return joined_df.select(*_JOINED_COLUMNS, *label_flags())
