"""Job that assigns each variant to the manifest block containing its position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.functions.variants import block_id
from varloom.operators.intervals import (
    BLOCK_BIN_BITS,
    join_covering,
    filter_valid_intervals,
)
from varloom.operators.names import collect_distinct_names
from varloom.operators.variants import select_distinct_non_null
from varloom.schema import LIST_FIELDS
from varloom.session import run_concurrently
from varloom.sinks import text
from varloom.sinks.outputs import Outputs
from varloom.sources.tables import Tables


def split_variants_into_blocks(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each variant to a block by its coordinates and write one variant list per block.

    Annotation runs take a variant's block from its input folder, so ``misfiled`` flags variants
    found in the wrong folder. Variants that fall outside every block or cannot be serialized as a
    text line are quarantined.
    """
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output)
    variants_df = select_distinct_non_null(
        tables["block_variants"], "block_id", *LIST_FIELDS
    )
    assignments_df = (
        join_covering(
            variants_df,
            _make_blocks_disjoint(tables["ld_blocks"]),
            "left",
            bits=BLOCK_BIN_BITS,
        )
        .groupBy(*LIST_FIELDS, "home_block")
        .agg(
            F.count("*").cast("int").alias("folders"),
            F.bool_or(~F.col("block_id").eqNullSafe(F.col("home_block"))).alias(
                "misfiled"
            ),
        )
    )
    assignments_df = outputs.table("home_blocks").write(assignments_df).read()

    matched_df = assignments_df.where(F.col("home_block").isNotNull())
    matched_df = matched_df.select(F.col("home_block").alias("block_id"), *LIST_FIELDS)
    variant_lists = text.BlockTexts(
        matched_df, collect_distinct_names(matched_df, "block_id")
    ).variant_lists()
    reason = F.when(F.col("home_block").isNull(), "no_block").when(
        ~text.fits_on_a_line(), "left_out_of_list"
    )
    rejected_df = assignments_df.where(reason.isNotNull()).select(
        *LIST_FIELDS, reason.alias("reason")
    )
    run_concurrently(
        spark,
        lambda: outputs.text_per_block("lists").write(variant_lists),
        lambda: outputs.quarantine("unfiled_variants").write(rejected_df),
    )
    return assignments_df


def _make_blocks_disjoint(manifest_df: DataFrame) -> DataFrame:
    """Trim each block's overlap with preceding blocks so a position matches at most one block."""
    preceding_window = (
        Window.partitionBy("chrom")
        .orderBy("start_pos", "end_pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return filter_valid_intervals(manifest_df).select(
        block_id().alias("home_block"),
        "chrom",
        F.greatest("start_pos", F.max("end_pos").over(preceding_window)).alias(
            "start_pos"
        ),
        "end_pos",
    )
