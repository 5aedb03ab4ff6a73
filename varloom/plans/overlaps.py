"""Jobs that count the track intervals overlapping each variant and write the counts as BED."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.depths import OVERLAPS
from varloom.functions.values import all_not_null
from varloom.operators.coverage import Coverage
from varloom.operators.names import get_annotation_tracks
from varloom.operators.tiling import Tiling
from varloom.operators.variants import (
    as_intervals,
    filter_by_blocks,
    filter_valid_variants,
)
from varloom.schema import LIST_FIELDS
from varloom.session import concurrent_steps, materialize, run_concurrently
from varloom.sinks import text
from varloom.sinks.layout import with_cell_counts, with_dense_counts
from varloom.sinks.outputs import Outputs
from varloom.sources.annotated_bed import AnnotatedBeds
from varloom.sources.lines import read_gzipped_parts
from varloom.sources.tables import Tables


def load_listed_variants(
    tables: Tables, blocks: Collection[str] | None = None
) -> DataFrame:
    """Load the valid variants in ``blocks`` (default: all manifest blocks), keeping duplicates."""
    variants = filter_valid_variants(tables["block_variants"])
    return filter_by_blocks(variants, tables.blocks if blocks is None else blocks)


def get_excluded_variants(variants: DataFrame) -> DataFrame:
    """Return the variants excluded from at least one output, with a ``reason`` column."""
    reason = (
        F.when(~all_not_null(*LIST_FIELDS), "missing_field")
        .when(F.col("pos") < 1, "bad_position")
        .when(~text.fits_on_a_line(), "left_out_of_bed")
    )
    flagged_df = variants.select("block_id", *LIST_FIELDS, reason.alias("reason"))
    return flagged_df.where(all_not_null("reason"))


def materialize_overlaps(
    variants: DataFrame,
    blocks: Collection[str],
    coverage: Coverage,
    in_bundles: bool = False,
) -> tuple[DataFrame, Tiling]:
    """Return the variants in ``blocks`` with ``overlaps``, and a tiling for sorted writes.

    Both are computed once and reused by all downstream outputs. If ``in_bundles`` is set, the
    tiling compresses its shuffle data.
    """
    tiling, coverage = run_concurrently(
        variants.sparkSession,
        partial(text.block_tiling, variants, blocks),
        partial(coverage.planned_for, variants),
    )
    tiling = tiling.in_bundles() if in_bundles else tiling
    return (
        materialize(coverage.measure(variants, OVERLAPS, tiling), "overlaps", "zstd"),
        tiling,
    )


def variants_to_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the listed variants to the single-base BED intervals that interval tools expect."""
    return as_intervals(load_listed_variants(Tables(spark, tables_dir)))


def count_track_overlaps(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Count the intervals overlapping each listed variant, per annotation track.

    Writes two BED files per block: a gzipped one with only variants, and one that includes counts.
    """
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output)
    blocks = tables.blocks
    tracks = get_annotation_tracks(tables.cell_types)
    with concurrent_steps(spark) as submit:
        submit(
            outputs.quarantine("variants").write,
            get_excluded_variants(tables["block_variants"]),
        )
        overlaps_df, tiling = materialize_overlaps(
            load_listed_variants(tables), blocks, tables.coverage(tracks)
        )
        bed_formatter = text.BlockTexts(overlaps_df, blocks, tiling)
        submit(
            outputs.text_per_block("variant_bed", "gzip").write,
            bed_formatter.variant_beds(),
        )
        outputs.text_per_block("annotated_bed").write(
            bed_formatter.annotated_beds(tracks)
        )
    return with_cell_counts(
        with_dense_counts(as_intervals(overlaps_df), tracks), tables.cell_types
    )


def export_combined_bed(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write all listed variants and their counts as one sorted, gzipped BED in ordered part files.

    Returns the lines as read back from those files, numbered from 1 after the header.
    """
    tables = Tables(spark, tables_dir)
    coverage = tables.coverage(get_annotation_tracks(tables.cell_types))
    store = Outputs(spark, output).text("combined_bed", "gzip")
    store.write(text.CombinedBed(load_listed_variants(tables)).counting(coverage))
    lines = read_gzipped_parts(spark, store.folder).where("line_no > 1")
    return lines.selectExpr("line_no - 1 AS line_no", "line_text AS bed_line")


def import_annotated_beds(
    spark: SparkSession, paths: Iterable[str], pattern: str | None = None
) -> DataFrame:
    """Read the non-zero counts from annotated BED files, one row per variant and track."""
    return AnnotatedBeds(spark, paths, pattern).sparse()
