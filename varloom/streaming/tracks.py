"""Streaming job that maintains overlap counts from incoming track intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.depths import OVERLAPS
from varloom.functions.values import all_not_null
from varloom.operators.coverage import Coverage
from varloom.operators.intervals import prune_sites_to_interval_bounds
from varloom.operators.joins import round_up_to_parallelism, tasks_for
from varloom.operators.names import collect_distinct_names
from varloom.operators.tiling import Tiling
from varloom.schema import SITE_COLUMNS
from varloom.sinks.outputs import Outputs
from varloom.sources.tables import Tables
from varloom.streaming.arrivals import Arrivals

# Target number of rows per task for in-memory aggregation.
TASK_ROWS = 500_000

# Approximate bytes per stored count row, used to size earlier batches without scanning them.
STORED_ROW_BYTES = 2


def keep_track_counts(
    spark: SparkSession, arrivals: Arrivals, tables_dir: str, output: str
) -> DataFrame:
    """Maintain the count of overlapping intervals per variant site and track as intervals arrive.

    Counts are additive, so each batch appends partial counts that are summed on read. Distinct
    sites are stored once in genomic order, and each batch reads those within its interval bounds.
    """
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output)
    schema = "chrom string, pos bigint, track string, overlap_count bigint"
    log = outputs.log("track_count_changes", schema, combine=_sum_overlap_counts)
    sites_store = outputs.table("sites").refresh(
        tables.fingerprint("block_variants"),
        lambda: _get_sorted_distinct_sites(tables["block_variants"]),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        coverage = Coverage.of_tracks(
            batch_df, collect_distinct_names(batch_df, "track")
        )
        overlaps_df = coverage.measure(
            prune_sites_to_interval_bounds(sites_store.read(), batch_df), OVERLAPS
        )
        depths_df = coverage.named(
            overlaps_df.select(*SITE_COLUMNS, F.inline("overlaps"))
        )
        log.append(depths_df.withColumnRenamed("depth", "overlap_count"), batch_id)

    arrivals.feed(arrivals.read(spark, "track_intervals"), log, process_batch)
    return _sum_overlap_counts(log.read())


def _get_sorted_distinct_sites(variants: DataFrame) -> DataFrame:
    sites_df = variants.where(all_not_null(*SITE_COLUMNS)).select(*SITE_COLUMNS)
    num_partitions = round_up_to_parallelism(sites_df, sites_df.count() / TASK_ROWS)
    tiling = Tiling(sites_df)
    if tiling.crowded:
        sites_df = tiling.distribute(sites_df).distinct()
    return (
        sites_df.repartitionByRange(num_partitions, *SITE_COLUMNS)
        .distinct()
        .sortWithinPartitions(*SITE_COLUMNS)
    )


def _sum_overlap_counts(changes: DataFrame) -> DataFrame:
    # Each (site, track) pair is unique within a batch, so map-side aggregation would gain little.
    num_partitions = tasks_for(changes, TASK_ROWS * STORED_ROW_BYTES)
    grouped = changes.repartition(num_partitions, *SITE_COLUMNS).groupBy(
        *SITE_COLUMNS, "track"
    )
    return grouped.agg(F.sum("overlap_count").alias("overlap_count"))
