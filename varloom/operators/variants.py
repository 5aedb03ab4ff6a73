"""Variant list filters and projections shared by many jobs."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.values import all_not_null, is_in, quoted
from varloom.functions.variants import block_id
from varloom.operators.joins import join_listing, join_lookup
from varloom.operators.names import create_local_df
from varloom.schema import BED_FIELDS, INTERVAL_COLUMNS, LIST_FIELDS

# Up to this many blocks are selected with a filter pushed down to the scan. Larger sets use a join.
MAX_FILTER_BLOCKS = 2_000


def select_distinct_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns`` that contain no nulls."""
    return df.where(all_not_null(*columns)).select(*columns).distinct()


def filter_valid_variants(variants: DataFrame) -> DataFrame:
    """Keep the variants that can be annotated: no null list fields and a positive position."""
    valid = variants.where(all_not_null(*LIST_FIELDS) & (F.col("pos") >= 1))
    return valid.select("block_id", *LIST_FIELDS)


def as_intervals(variants: DataFrame) -> DataFrame:
    """Replace ``pos`` with the one-base interval ``[pos - 1, pos)``, regardless of allele length."""
    extra_columns = [
        quoted(name)
        for name in variants.columns
        if name not in ("block_id", *LIST_FIELDS)
    ]
    bounds = {"start_pos": F.col("pos") - 1, "end_pos": F.col("pos")}
    return variants.withColumns(bounds).select("block_id", *BED_FIELDS, *extra_columns)


def with_block_bounds(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``block_chrom``, ``block_start`` and ``block_end``; null if not in the manifest."""
    bounds = manifest.select(block_id(), *INTERVAL_COLUMNS).distinct()
    bounds = bounds.toDF("block_id", "block_chrom", "block_start", "block_end")
    return join_listing(rows, bounds, ["block_id"])


def create_block_table(spark: SparkSession, blocks: Iterable[str]) -> DataFrame:
    return create_local_df(spark, [(block,) for block in blocks], "block_id string")


def filter_by_blocks(rows: DataFrame, blocks: Collection[str]) -> DataFrame:
    """Keep the rows whose ``block_id`` is in ``blocks``."""
    if len(blocks) <= MAX_FILTER_BLOCKS:
        return rows.where(is_in("block_id", blocks))
    return rows.join(
        F.broadcast(create_block_table(rows.sparkSession, blocks)),
        "block_id",
        "left_semi",
    )


def compute_variant_spans(variants: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute the span of the variants per block and chromosome, plus any ``extra_aggregates``."""
    return variants.groupBy("block_id", "chrom").agg(
        (F.min("pos") - 1).alias("span_start"),
        F.max("pos").alias("span_end"),
        *extra_aggregates,
    )


def get_latest_revision_ids(revisions: DataFrame) -> DataFrame:
    """Return the highest ``revision_id`` for each ``block_id``."""
    return revisions.groupBy("block_id").agg(F.max("revision_id").alias("revision_id"))


def filter_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Keep the rows of each block's latest revision."""
    join_keys = ["block_id", "revision_id"]
    return join_lookup(
        revisions, get_latest_revision_ids(revisions), join_keys, "left_semi"
    )
