"""Data quality checks that catch invalid inputs before they fail a run or defaults mask them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.functions.values import (
    null_outside_unit_range,
    all_not_null,
    is_in,
    fill_null,
)
from varloom.functions.variants import build_variant_id, is_acgt_allele
from varloom.operators.names import collect_distinct_names, create_local_df
from varloom.operators.variants import with_block_bounds
from varloom.schema import FREQUENCY_COLUMNS, INTERVAL_COLUMNS, LIST_FIELDS
from varloom.session import materialize, run_concurrently
from varloom.sinks.outputs import Outputs
from varloom.sources.deliveries import (
    FETAL_FILE,
    REQUIRED_FILES,
    in_same_drop,
    is_file,
    open_delivery,
)
from varloom.sources.parsers import get_expected_track_files
from varloom.sources.tables import Tables


def check_input_files(spark: SparkSession, source: str) -> DataFrame:
    """Report the size and status ('ok', 'empty' or 'missing') of each present or required file."""
    delivery = open_delivery(spark, source)
    file_stats_df = (
        delivery.lines()
        .groupBy("file_path")
        .agg(
            F.count("line_text").alias("line_count"),
            F.sum(F.octet_length("line_text") + 1).alias("text_bytes"),
        )
    )
    listing_df = delivery.listing()
    required_df = (
        listing_df.where(F.col("file_path").contains("/"))
        .select(
            F.explode(F.array(*map(in_same_drop, REQUIRED_FILES))).alias("file_path")
        )
        .union(
            get_expected_track_files(listing_df)
            .where(is_file(FETAL_FILE))
            .select("file_path")
        )
        .distinct()
        .withColumn("is_required", F.lit(True))
    )
    line_count = F.col("line_count")
    status = (
        F.when(line_count.isNull(), "missing")
        .when(line_count == 0, "empty")
        .otherwise("ok")
    )
    return file_stats_df.join(required_df, "file_path", "full").select(
        "file_path",
        fill_null("is_required", False),
        fill_null("line_count", 0),
        fill_null("text_bytes", 0),
        status.alias("status"),
    )


def validate_variant_lists(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid variant list rows and return them with all their error reasons.

    Valid rows are written with the ``block_variants`` schema, ready to use as input to a run.
    """
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output)
    columns = ["block_id", *LIST_FIELDS]
    # Aggregate duplicates first, so each window partition has at most one row per block.
    validated_df = materialize(
        tables["block_variants"]
        .groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("folders", F.count("*").over(Window.partitionBy(*LIST_FIELDS)))
        .transform(with_block_bounds, tables["ld_blocks"])
        .select(*columns, "copies", _variant_error_reasons().alias("faults")),
        "checked-lists",
    )
    is_valid = F.col("faults") == ""
    quarantine, _ = run_concurrently(
        spark,
        lambda: outputs.quarantine("faulty_variants").write(
            validated_df.where(~is_valid)
        ),
        lambda: outputs.table("clean_lists").write(
            validated_df.where(is_valid).select(*columns)
        ),
    )
    return quarantine.read()


def _variant_error_reasons() -> Column:
    is_complete = all_not_null(*LIST_FIELDS)
    is_known_block = F.col("block_chrom").isNotNull()
    pos = F.col("pos")
    is_within_block = (
        (F.col("chrom") == F.col("block_chrom"))
        & (F.col("block_start") < pos)
        & (pos <= F.col("block_end"))
    )
    has_valid_alleles = (
        is_acgt_allele("ref_allele")
        & is_acgt_allele("alt_allele")
        & (F.col("ref_allele") != F.col("alt_allele"))
    )
    error_conditions = {
        "missing_field": ~is_complete,
        "bad_position": is_complete & (pos < 1),
        "unlisted_block": ~is_known_block,
        "outside_block": is_complete & is_known_block & ~is_within_block,
        "bad_allele": is_complete & ~has_valid_alleles,
        "id_mismatch": is_complete & (F.col("variant_id") != build_variant_id()),
        "several_blocks": is_complete & (F.col("folders") > 1),
        "repeated": F.col("copies") > 1,
    }
    return F.concat_ws(
        ",",
        *(F.when(condition, reason) for reason, condition in error_conditions.items()),
    )


def validate_intervals(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Count valid, duplicate and invalid intervals for each track and the regulatory elements.

    Invalid rows are quarantined. Cell types with no intervals are reported with zero counts.
    """
    tables = Tables(spark, tables_dir)
    track_name = F.concat(F.lit("track:"), "track").alias("source_name")
    validation_status = (
        F.when(~all_not_null(*INTERVAL_COLUMNS), "null")
        .when(
            (F.col("start_pos") < 0) | (F.col("end_pos") <= F.col("start_pos")),
            "bad_range",
        )
        .when(
            ~is_in("chrom", collect_distinct_names(tables["ld_blocks"], "chrom")),
            "foreign",
        )
        .otherwise("sound")
    )
    intervals_df = (
        tables["track_intervals"]
        .select(track_name, *INTERVAL_COLUMNS)
        .union(
            tables["regulatory_elements"].select(F.lit("elements"), *INTERVAL_COLUMNS)
        )
        .withColumn("reason", validation_status)
    )
    is_valid = F.col("reason") == "sound"
    Outputs(spark, output).quarantine("intervals").write(intervals_df.where(~is_valid))

    expected_sources = [
        ("elements",),
        *((f"track:{name}",) for name in tables.cell_types),
    ]

    def count_rows_where(condition: Column, count: Column = F.col("count")) -> Column:
        return F.coalesce(F.sum(F.when(condition, count)), F.lit(0))

    return (
        intervals_df.groupBy(*intervals_df.columns)
        .count()
        .unionByName(
            create_local_df(spark, expected_sources, "source_name string"),
            allowMissingColumns=True,
        )
        .groupBy("source_name")
        .agg(
            count_rows_where(F.lit(True)).alias("total_rows"),
            *(
                count_rows_where(F.col("reason") == reason).alias(f"{reason}_rows")
                for reason in ("null", "bad_range", "foreign", "sound")
            ),
            count_rows_where(is_valid, F.col("count") - 1).alias("repeated_rows"),
            F.max(F.when(is_valid, F.col("end_pos") - F.col("start_pos"))).alias(
                "longest"
            ),
        )
    )


def validate_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile frequency columns per chromosome for missing, out-of-range and conflicting values."""
    frequencies_df = Tables(spark, tables_dir)["allele_frequencies"]
    columns = ["af", *FREQUENCY_COLUMNS]
    value = F.col("value")
    profiles_df = (
        frequencies_df.unpivot("chrom", columns, "column_name", "value")
        .groupBy("chrom", "column_name")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(value.isNull()).alias("null_values"),
            F.count_if(F.isnan(value)).alias("nan_values"),
            F.count_if(~F.isnan(value) & ~value.between(0, 1)).alias("out_of_range"),
            F.count_if(value == 0).alias("zero_values"),
            F.count_if((value > 0) & (value <= 1)).alias("positive_values"),
            F.avg(null_outside_unit_range("value")).alias("mean_value"),
        )
    )
    conflict_flags = [
        (
            F.min(null_outside_unit_range(name)) < F.max(null_outside_unit_range(name))
        ).alias(name)
        for name in columns
    ]
    conflicts_df = (
        frequencies_df.where(all_not_null("variant_id"))
        .groupBy("chrom", "variant_id")
        .agg(*conflict_flags)
        .groupBy("chrom")
        .agg(*(F.count_if(name).alias(name) for name in columns))
        .unpivot("chrom", columns, "column_name", "conflicting_ids")
    )
    return profiles_df.join(conflicts_df, ["chrom", "column_name"], "left").select(
        *profiles_df.columns, fill_null("conflicting_ids", 0)
    )
