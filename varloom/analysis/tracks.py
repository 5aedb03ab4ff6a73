"""Track-level analyses of coverage and pairwise similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.profiles import count_slots
from varloom.operators.cooccurrence import (
    shared_bases,
    count_cooccurrences,
    compute_cooccurrence_matrix,
    to_track_pairs,
)
from varloom.operators.intervals import filter_valid_intervals
from varloom.operators.names import create_slot_table, create_local_df
from varloom.operators.sweeps import compute_slot_stats, merge_coverage_intervals
from varloom.schema import INTERVAL_COLUMNS, VARIANT_COLUMNS
from varloom.sources.tables import Tables


def track_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each track's intervals, merged runs, covered bases, max depth and covered variants."""
    tables = Tables(spark, tables_dir)
    variants = tables["block_variants"]
    coverage = tables.coverage(tables.tracks).prepared_for(variants)
    interval_counts = (
        filter_valid_intervals(coverage.intervals)
        .groupBy("slot")
        .agg(F.count("*").alias("intervals"))
    )
    variant_slots = coverage.slot_lists(variants, VARIANT_COLUMNS).select(
        F.explode("slots").alias("slot")
    )
    return (
        create_slot_table(spark, tables.tracks)
        .join(interval_counts, "slot", "left")
        .join(compute_slot_stats(coverage), "slot", "left")
        .join(variant_slots.groupBy("slot").count(), "slot", "left")
        .selectExpr(
            "track",
            "intervals AS interval_rows",
            "runs AS merged_runs",
            "bases AS bases_covered",
            "int(deepest) AS max_depth",
            "count AS variants_covered",
        )
        .fillna(0)
    )


def consensus_open_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the peaks of all cell types into consensus regions, with peak and cell type counts."""
    tables = Tables(spark, tables_dir)
    return merge_coverage_intervals(tables.coverage(tables.cell_types)).select(
        *INTERVAL_COLUMNS,
        F.col("members").alias("interval_rows"),
        count_slots(len(tables.cell_types)).alias("open_cell_types"),
    )


def track_base_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the shared base count and Jaccard index for each pair of overlapping tracks."""
    tables = Tables(spark, tables_dir)
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (
        to_track_pairs(shared_bases(tables.coverage(tables.tracks)), tables.tracks)
        .where(F.col("shared") > 0)
        .select(
            "track_a",
            "track_b",
            F.col("shared").alias("shared_bases"),
            union_size.alias("union_bases"),
            (F.col("shared") / union_size).alias("jaccard"),
        )
    )


def track_annotation_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the pairwise correlation of track coverage flags across all variants."""
    tables = Tables(spark, tables_dir)
    # The numerator is a difference of large products, so use decimals to compute it exactly.
    n, n_a, n_b, n_both = (
        F.col(name).cast("decimal(18, 0)")
        for name in ("everything", "size_a", "size_b", "shared")
    )
    denominator = F.sqrt(
        (n_a * (n - n_a)).cast("double") * (n_b * (n - n_b)).cast("double")
    )
    profiles = tables.coverage(tables.tracks).profiles(
        tables["block_variants"], VARIANT_COLUMNS
    )
    return to_track_pairs(
        count_cooccurrences(profiles, len(tables.tracks)), tables.tracks
    ).select(
        "track_a",
        "track_b",
        F.col("size_a").alias("covered_a"),
        F.col("size_b").alias("covered_b"),
        F.col("shared").alias("covered_both"),
        F.try_divide((n * n_both - n_a * n_b).cast("double"), denominator).alias(
            "correlation"
        ),
    )


def cell_type_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster cell types by shared variant sites using complete linkage, with one row per merge."""
    tables = Tables(spark, tables_dir)
    cell_types = tables.cell_types
    sites = tables.coverage(cell_types).covered(tables["block_variants"])
    cooccurrence, _ = compute_cooccurrence_matrix(sites, len(cell_types))

    nonempty_slots = np.flatnonzero(cooccurrence.diagonal())
    cooccurrence = cooccurrence[np.ix_(nonempty_slots, nonempty_slots)]
    site_counts = cooccurrence.diagonal()
    similarity = cooccurrence / (
        site_counts[:, None] + site_counts[None, :] - cooccurrence
    )
    return create_local_df(
        spark,
        _complete_linkage(similarity, [cell_types[slot] for slot in nonempty_slots]),
        "merge_no int, group_a string, group_b string, similarity double, merged_tracks int",
    )


def _complete_linkage(similarity: np.ndarray, names: Sequence[str]) -> Iterator[tuple]:
    """Repeatedly merge the two most similar clusters, keeping the first one's index and name."""
    cluster_sizes = [1] * len(names)
    np.fill_diagonal(similarity, -1)
    for merge_no in range(1, len(names)):
        # argmax returns the first maximum in row-major order, so ties go to the earliest names.
        a, b = np.unravel_index(similarity.argmax(), similarity.shape)
        cluster_sizes[a] += cluster_sizes[b]
        yield merge_no, names[a], names[b], float(similarity[a, b]), cluster_sizes[a]
        similarity[a, :] = similarity[:, a] = np.minimum(similarity[a], similarity[b])
        similarity[b, :] = similarity[:, b] = -1
