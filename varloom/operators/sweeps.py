"""Base-level track coverage, computed per region and then merged across region boundaries."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.functions.depths import OVERLAPS
from varloom.functions.profiles import pack_profiles, union_profiles
from varloom.operators.coverage import Coverage
from varloom.operators.intervals import (
    bin_range,
    filter_valid_intervals,
    explode_to_bins,
)
from varloom.operators.packs import DEPTH, END, START, compute_depths, flatten_intervals
from varloom.operators.running import merge_intervals
from varloom.operators.tiling import REGION_BITS
from varloom.schema import INTERVAL_COLUMNS
from varloom.session import materialize


def compute_slot_stats(coverage: Coverage) -> DataFrame:
    """Compute merged ``runs``, covered ``bases`` and maximum depth (``deepest``) per ``slot``."""
    schema = "slot bigint, chrom string, border bigint, runs bigint, bases bigint, deepest bigint"
    # Two runs that meet at a region boundary count as one.
    run_count = F.sum("runs") - (F.count("border") == 2).cast("int")
    agg_exprs = F.sum("bases").alias("bases"), F.max("deepest").alias("deepest")
    return (
        coverage.sweep(_compute_region_stats, schema)
        .groupBy("slot", "chrom", "border")
        .agg(run_count.alias("runs"), *agg_exprs)
        .groupBy("slot")
        .agg(F.sum("runs").alias("runs"), *agg_exprs)
    )


def merge_coverage_intervals(coverage: Coverage) -> DataFrame:
    """Merge overlapping or adjacent intervals across slots, adding ``members`` and ``profile``."""
    first_bases = Coverage.of_all(_first_base_intervals(coverage), "first_base")
    merged_per_region = (coverage + first_bases).sweep(
        partial(_merge_region_intervals, slots=coverage.slots),
        "chrom string, start_pos bigint, end_pos bigint, members bigint, profile array<bigint>",
    )
    return merge_intervals(
        merged_per_region,
        members=F.sum("members"),
        profile=union_profiles(coverage.slots),
    )


def count_interval_overlaps(intervals: DataFrame, coverage: Coverage) -> DataFrame:
    """Count the coverage intervals that overlap each distinct interval, per overlapping ``slot``.

    ``count`` includes those that cover the interval's first base (``first_base_count``) and those
    that start further inside it.
    """
    intervals = filter_valid_intervals(intervals).selectExpr(
        *INTERVAL_COLUMNS, "start_pos + 1 AS pos"
    )
    first_base_overlaps = coverage.measure(intervals, OVERLAPS, distinct=True)
    remainders = intervals.selectExpr("chrom", "pos AS start_pos", "end_pos")
    interior_overlaps = count_covered_bases(
        remainders,
        Coverage(_first_base_intervals(coverage), coverage.names),
        repeats=True,
    )
    return (
        first_base_overlaps.selectExpr(
            *INTERVAL_COLUMNS, "inline(overlaps)", "1 AS is_first"
        )
        .union(
            interior_overlaps.selectExpr(
                "chrom", "start_pos - 1", "end_pos", "inline(overlaps)", "0"
            )
        )
        .groupBy(*INTERVAL_COLUMNS, "slot")
        .agg(
            F.expr("sum(depth) AS count"),
            F.expr("sum(depth * is_first) AS first_base_count"),
        )
    )


def count_covered_bases(
    intervals: DataFrame, coverage: Coverage, repeats: bool = False
) -> DataFrame:
    """Return the distinct valid intervals with ``overlaps``, their covered base count per slot.

    If ``repeats`` is set, a base is counted once for every interval that covers it.
    """
    intervals = filter_valid_intervals(intervals).select(*INTERVAL_COLUMNS)
    coverage = coverage.prepared_for(
        intervals.selectExpr("chrom", "explode(array(start_pos + 1, end_pos)) AS pos")
    )
    regions = coverage.packed.selectExpr("chrom", "region AS bin")
    parts = explode_to_bins(intervals, regions, REGION_BITS).selectExpr(
        *INTERVAL_COLUMNS,
        f"greatest(start_pos, shiftleft(bin, {REGION_BITS})) + 1 AS pos",
    )
    count_bases = partial(_count_bases_in_region, repeats=repeats)
    parts = coverage.measure(parts, OVERLAPS, distinct=True, gauge=count_bases)
    parts = materialize(parts.drop("pos"), "parts")

    first_bin, last_bin = bin_range(REGION_BITS)
    entry = F.when(F.col("slot").isNotNull(), F.struct("slot", "depth"))
    multi_region_totals = (
        parts.unionByName(intervals, allowMissingColumns=True)
        .where(first_bin < last_bin)
        .select(*INTERVAL_COLUMNS, F.inline_outer("overlaps"))
        .groupBy(*INTERVAL_COLUMNS, "slot")
        .agg(F.sum("depth").alias("depth"))
        .groupBy(*INTERVAL_COLUMNS)
        .agg(F.sort_array(F.collect_list(entry)).alias("overlaps"))
    )
    return parts.where(first_bin == last_bin).unionByName(multi_region_totals)


def _first_base_intervals(coverage: Coverage) -> DataFrame:
    """Truncate each valid interval to its first base.

    Flattening loses the interval count, but it can be recovered from the depth of the first bases.
    """
    return filter_valid_intervals(coverage.intervals).withColumn(
        "end_pos", F.col("start_pos") + 1
    )


def _compute_region_stats(chrom: str, intervals: np.ndarray) -> pa.RecordBatch:
    slot, start, end, depth = intervals.T
    is_slot_start = np.append(True, slot[1:] != slot[:-1])
    is_run_start = is_slot_start | (start != np.roll(end, 1))
    is_run_endpoint = np.column_stack([is_run_start, np.roll(is_run_start, -1)])
    row_idx, endpoint_idx = np.nonzero(
        is_run_endpoint & _is_region_boundary(intervals[:, [START, END]])
    )
    slot_starts = np.flatnonzero(is_slot_start)
    stats = {
        "runs": np.add.reduceat(is_run_start, slot_starts),
        "bases": np.add.reduceat(end - start, slot_starts),
        "deepest": np.maximum.reduceat(depth, slot_starts),
    }
    return pa.record_batch(
        {
            "slot": np.append(slot[slot_starts], slot[row_idx]),
            "chrom": pa.repeat(chrom, len(slot_starts) + len(row_idx)),
            "border": pa.array(
                [None] * len(slot_starts)
                + list(intervals[row_idx, START + endpoint_idx]),
                "int64",
            ),
            **{
                name: np.pad(values, (0, len(row_idx)))
                for name, values in stats.items()
            },
        }
    )


def _merge_region_intervals(
    chrom: str, intervals: np.ndarray, slots: int
) -> pa.RecordBatch:
    slot, start, end, depth = intervals[np.argsort(intervals[:, START])].T
    running_max_end = np.maximum.accumulate(end)
    is_run_start = np.append(True, start[1:] > running_max_end[:-1])
    run_starts = np.flatnonzero(is_run_start)
    has_slot = np.zeros((len(run_starts), slots + 1), bool)
    has_slot[is_run_start.cumsum() - 1, slot] = True
    return pa.record_batch(
        {
            "chrom": pa.repeat(chrom, len(run_starts)),
            "start_pos": start[run_starts],
            "end_pos": np.maximum.reduceat(end, run_starts),
            "members": np.add.reduceat(depth * (slot == slots), run_starts),
            "profile": pack_profiles(has_slot[:, :slots]),
        }
    )


def _count_bases_in_region(
    parts: pa.RecordBatch, intervals: np.ndarray, slots: int, repeats: bool
) -> np.ndarray:
    """Count covered bases per slot from each ``pos`` to ``end_pos``, clipped to the region end."""
    intervals = flatten_intervals(intervals)
    start = parts["pos"].to_numpy() - 1
    end = np.minimum(parts["end_pos"].to_numpy() - 1, start | (2**REGION_BITS - 1)) + 1
    endpoints, inverse_idx = np.unique(np.append(start, end), return_inverse=True)

    def sum_weights(weights: np.ndarray | int, end_pos: np.ndarray | int) -> np.ndarray:
        weighted = intervals.copy()
        weighted[:, DEPTH] = weights * (intervals[:, DEPTH] if repeats else 1)
        weighted[:, END] = end_pos
        return compute_depths(endpoints, weighted, slots)

    ends = intervals[:, END]
    started_lengths = sum_weights(ends - intervals[:, START], end_pos=endpoints[-1])
    remaining_lengths = sum_weights(ends, end_pos=ends) - endpoints[
        :, None
    ] * sum_weights(1, end_pos=ends)
    # An interval that extends through empty regions is counted in full in its starting region.
    prefix_sums = (
        started_lengths - remaining_lengths * ~_is_region_boundary(endpoints)[:, None]
    )
    return (
        prefix_sums[inverse_idx[len(start) :]] - prefix_sums[inverse_idx[: len(start)]]
    )


def _is_region_boundary(coordinates: np.ndarray) -> np.ndarray:
    return coordinates % 2**REGION_BITS == 0
