"""Per-block jobs that resume after an interruption or isolate block failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.files import FileSystemClient
from varloom.functions.depths import COUNTS, MAX_DEPTH
from varloom.functions.values import all_not_null, fill_null
from varloom.operators.coverage import Coverage
from varloom.operators.intervals import prune_intervals_to_site_bounds
from varloom.operators.names import collect_listing, create_local_df
from varloom.operators.tiling import Tiling
from varloom.operators.variants import create_block_table, filter_by_blocks
from varloom.plans.overlaps import load_listed_variants
from varloom.plans.stamps import compute_block_checksums, combine_fingerprints
from varloom.schema import CONSERVATION_TRACKS, LIST_FIELDS, SITE_COLUMNS
from varloom.session import run_concurrently
from varloom.sinks import layout
from varloom.sinks.outputs import Outputs
from varloom.sources.tables import Tables

# An interruption loses at most one batch of this size. Each batch rereads nearby track intervals.
BLOCKS_PER_STEP = 500


def with_overlap_totals(
    variants: DataFrame, tables: Tables, nearby_only: bool
) -> DataFrame:
    """Add the overlap counts ``cell_total`` (summed across cell types), ``rocc`` and ``uce``.

    Rows are returned in block order. ``nearby_only`` prunes the track intervals to read, at the
    cost of an extra pass over the variants.
    """
    intervals = tables["track_intervals"]
    intervals, tiling = run_concurrently(
        tables.spark,
        lambda: (
            prune_intervals_to_site_bounds(intervals, variants)
            if nearby_only
            else intervals
        ),
        lambda: Tiling(variants, "block_id"),
    )
    conservation_groups = {track.lower(): [track] for track in CONSERVATION_TRACKS}
    coverage = Coverage.of_groups(
        intervals, cell_total=tables.cell_types, **conservation_groups
    )
    return tiling.in_order(coverage.with_totals(variants, tiling))


class ResumableOverlapRun:
    """Writes per-block overlap totals in batches so that an interrupted run can resume.

    Pending blocks are determined from the output directory alone. Each row records the number of
    the ``attempt`` that wrote it.
    """

    def __init__(self, tables: Tables, outputs: Outputs):
        self.store = outputs.partitioned("block_totals")
        self._tables = tables
        self._attempts = f"{outputs.folder}/attempts"
        self._stamps = combine_fingerprints(
            compute_block_checksums(tables["block_variants"], tables.blocks),
            tables.cell_types,
            tables.fingerprint("track_intervals"),
        )

    def complete(self, blocks_per_step: int = BLOCKS_PER_STEP) -> DataFrame:
        """Process every missing, partially written or stale block and return all rows."""
        pending_blocks = list(self.store.outdated(self._stamps))
        if pending_blocks or not self.store.exists:
            attempt = self.begin_attempt()
            for offset in range(0, max(len(pending_blocks), 1), blocks_per_step):
                self.finish(pending_blocks[offset : offset + blocks_per_step], attempt)
        return self.store.read(self._tables.blocks)

    def begin_attempt(self) -> int:
        """Record the start of a new attempt and return its number."""
        fs = FileSystemClient(self._tables.spark)
        attempt = len(fs.names(self._attempts)) + 1
        fs.publish_text(f"{self._attempts}/{attempt}", "")
        return attempt

    def finish(self, blocks: Sequence[str], attempt: int) -> None:
        """Write the overlap totals for ``blocks`` and mark them complete."""
        variants = load_listed_variants(self._tables, blocks)
        is_subset = len(blocks) < len(self._tables.blocks)
        totals = with_overlap_totals(variants, self._tables, nearby_only=is_subset)
        fingerprints = {block: self._stamps[block] for block in blocks}
        self.store.replace(totals.withColumn("attempt", F.lit(attempt)), fingerprints)


def count_blocks_resumably(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    blocks_per_step: int = BLOCKS_PER_STEP,
) -> DataFrame:
    """Write per-block overlap totals; rerunning after an interruption skips completed blocks."""
    return ResumableOverlapRun(
        Tables(spark, tables_dir), Outputs(spark, output)
    ).complete(blocks_per_step)


def run_blocks_keep_going(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``tinyint`` counts for all tracks per block, skipping blocks that fail validation.

    Returns a status report with one row per manifest block. Failed blocks have no output, and the
    collated table exists only if all blocks succeed.
    """
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output)
    variants = filter_by_blocks(
        tables["block_variants"].select("block_id", *LIST_FIELDS), tables.blocks
    )
    coverage = tables.coverage(tables.tracks).prepared_for(variants)

    depths = coverage.measure(variants.select("block_id", *SITE_COLUMNS), MAX_DEPTH)
    status_df = _build_block_status_report(
        depths, create_block_table(spark, tables.blocks)
    )
    status_rows = collect_listing(status_df, "blocks")
    valid_blocks = [row["block_id"] for row in status_rows if row["status"] == "done"]

    variants = filter_by_blocks(variants, valid_blocks)
    tiling = Tiling(variants, "block_id")
    counts_df = tiling.in_order(coverage.measure(variants, COUNTS, tiling))
    block_store = outputs.partitioned("block_counts")
    block_store.write(
        layout.with_track_columns(counts_df, "alt_allele", tables.tracks, "tinyint")
    )
    if len(valid_blocks) == len(status_rows):
        outputs.collated().write(block_store.read())
    else:
        outputs.collated().withdraw()
    status_df = create_local_df(spark, status_rows, status_df.schema.toDDL()).coalesce(
        1
    )
    return outputs.table("outcomes").write(status_df).read()


def _build_block_status_report(depths: DataFrame, blocks: DataFrame) -> DataFrame:
    block_stats = depths.groupBy("block_id").agg(
        F.count("*").alias("list_rows"),
        F.max("deepest").alias("max_count"),
        F.bool_and(all_not_null(*SITE_COLUMNS) & (F.col("pos") >= 1)).alias("placed"),
    )
    status = (
        F.when(F.col("list_rows").isNull(), "no_list")
        .when(~F.col("placed"), "bad_position")
        .when(F.col("max_count") > layout.BYTE_LIMIT, "count_overflow")
        .otherwise("done")
    )
    return blocks.join(block_stats, "block_id", "left").select(
        "block_id",
        status.alias("status"),
        fill_null("list_rows", 0),
        fill_null("max_count", 0),
        F.when(status == "done", F.col("list_rows")).otherwise(0).alias("rows_written"),
    )
