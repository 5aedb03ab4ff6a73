"""Interval joins implemented as equi-joins on fixed-width genomic bins.

With only a range condition, Spark compares all pairs of rows on a chromosome. Assigning each
position to one bin and replicating each interval to the bins it overlaps limits comparisons to
rows in the same bin. The bin width is ``2 ** bits`` bases and does not affect the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.values import literal, all_not_null
from varloom.operators.keyed import KeyedJoin, JoinSide
from varloom.schema import SITE_COLUMNS

# Bins are several times the length of a typical peak or element, so few intervals span two bins.
BIN_BITS = 11

# Bins about twice the length of a peak, for joins where both sides may be dense.
NARROW_BIN_BITS = 9

# Bins for joining against whole blocks, which are millions of bases long.
BLOCK_BIN_BITS = 22

# Intervals spanning more than 2 ** FAN_OUT_BITS bins are replicated only to the required bins.
FAN_OUT_BITS = 12

# A filter with one predicate per chromosome is not worth its cost beyond this many predicates.
MAX_EXTENT_TERMS = 12


def filter_valid_intervals(intervals: DataFrame) -> DataFrame:
    """Drop null, empty and reversed intervals, which cover no bases."""
    return intervals.where("chrom IS NOT NULL AND start_pos < end_pos")


def with_site_bin(sites: DataFrame, bits: int = BIN_BITS) -> DataFrame:
    """Add the ``bin`` of each 1-based ``pos``."""
    return sites.withColumn("bin", F.expr(f"shiftright(pos - 1, {bits})"))


def bin_range(bits: int) -> tuple[Column, Column]:
    """Return the first and last bins that the row's interval overlaps."""
    return F.expr(f"shiftright(start_pos, {bits})"), F.expr(
        f"shiftright(end_pos - 1, {bits})"
    )


def is_long(bits: int) -> Column:
    """True where the row's interval spans more bins than the fan-out limit."""
    first_bin, last_bin = bin_range(bits)
    return last_bin - first_bin >= 2**FAN_OUT_BITS


def explode_to_bins(
    intervals: DataFrame, required_bins: DataFrame, bits: int = BIN_BITS
) -> DataFrame:
    """Explode each valid interval into one row per overlapping ``bin``.

    Very long intervals are replicated only to the ``(chrom, bin)`` pairs in ``required_bins``,
    found by a recursive join on coarser bins. Their cost therefore scales with the data rather
    than with interval length. One narrow scan checks whether any such intervals exist.
    """
    first_bin, last_bin = bin_range(bits)
    all_bins = F.explode(F.sequence(first_bin, last_bin))
    intervals = filter_valid_intervals(intervals)
    long_intervals = intervals.where(is_long(bits))
    if long_intervals.isEmpty():
        return intervals.withColumn("bin", all_bins)

    fine_bins = required_bins.select(
        "chrom",
        F.col("bin").alias("fine_bin"),
        F.shiftright("bin", FAN_OUT_BITS).alias("bin"),
    ).distinct()
    binned_long = (
        explode_to_bins(long_intervals, fine_bins, bits + FAN_OUT_BITS)
        .join(fine_bins, ["chrom", "bin"])
        .where(F.col("fine_bin").between(first_bin, last_bin))
        .drop("bin")
        .withColumnRenamed("fine_bin", "bin")
    )
    return (
        intervals.where(~is_long(bits))
        .withColumn("bin", all_bins)
        .unionByName(binned_long)
    )


def covers_position() -> Column:
    """True where the row's interval contains the row's ``pos``."""
    return F.expr("start_pos < pos AND pos <= end_pos")


def join_covering(
    sites: DataFrame,
    intervals: DataFrame,
    how: str = "inner",
    condition: Column | None = None,
    bits: int = BIN_BITS,
) -> DataFrame:
    """Join each row of ``sites`` to every interval that covers its ``(chrom, pos)``.

    ``condition`` is an optional extra join predicate. With ``how="left"``, unmatched rows are
    kept with null interval columns.
    """
    sites = with_site_bin(sites, bits)
    binned_intervals = explode_to_bins(intervals, sites, bits).withColumnsRenamed(
        {"chrom": "interval_chrom", "bin": "interval_bin"}
    )
    predicates = [F.expr("bin = interval_bin AND chrom = interval_chrom")]
    predicates.append(
        covers_position() if condition is None else covers_position() & condition
    )
    return sites.join(binned_intervals, predicates, how).drop(
        "bin", "interval_bin", "interval_chrom"
    )


def max_covering_value(
    sites: DataFrame,
    intervals: DataFrame,
    value_column: str,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Return each covered site's maximum ``value_column`` over intervals matching on ``also_on``.

    Both sides are deduplicated by coordinates within narrow bins before the join, which bounds the
    number of pairs per bin. Both are scanned more than once, so they should be materialized.
    """
    keys = ["bin", "chrom", *also_on]
    bits = NARROW_BIN_BITS
    key_hash = F.xxhash64(*keys).alias("cell")
    sites = with_site_bin(sites, bits).select(key_hash, *keys, "pos")
    clipped_intervals = explode_to_bins(intervals, sites, bits).select(
        key_hash,
        F.struct(*keys).alias("place"),
        F.expr(f"greatest(start_pos, shiftleft(bin, {bits})) AS start_pos"),
        F.expr(f"least(end_pos, shiftleft(bin + 1, {bits})) AS end_pos"),
        value_column,
    )
    lookup = JoinSide(
        clipped_intervals, "greatest", per=["place", "start_pos", "end_pos"]
    )
    pairs = KeyedJoin(
        "cell", JoinSide(sites, "distinct"), lookup, how="inner"
    ).rows.where(covers_position())
    # The join key is a hash, so compare the original keys to guard against collisions.
    max_value = F.max(F.when(F.struct(*keys) == F.col("place"), F.col(value_column)))
    return (
        pairs.groupBy(*SITE_COLUMNS)
        .agg(max_value.alias(value_column))
        .where(all_not_null(value_column))
    )


def prune_intervals_to_site_bounds(intervals: DataFrame, sites: DataFrame) -> DataFrame:
    """Drop intervals outside each chromosome's range of sites, since they cannot cover any.

    The filter is pushed down to the scan, so annotating a few blocks does not read whole tracks.
    """
    extents = (
        sites.where(all_not_null(*SITE_COLUMNS))
        .groupBy("chrom")
        .agg(F.min("pos"), F.max("pos"))
    )
    return _filter_by_extents(intervals, extents, "end_pos >= {} AND start_pos < {}")


def prune_sites_to_interval_bounds(sites: DataFrame, intervals: DataFrame) -> DataFrame:
    """Drop sites outside each chromosome's range of intervals, using predicate pushdown."""
    extents = (
        filter_valid_intervals(intervals)
        .groupBy("chrom")
        .agg(F.min("start_pos"), F.max("end_pos"))
    )
    return _filter_by_extents(sites, extents, "pos > {} AND pos <= {}")


def _filter_by_extents(df: DataFrame, extents: DataFrame, template: str) -> DataFrame:
    extent_rows = extents.take(MAX_EXTENT_TERMS + 1)
    if len(extent_rows) > MAX_EXTENT_TERMS:
        return df
    predicates = (
        f"(chrom = {literal(chrom)} AND {template.format(*bounds)})"
        for chrom, *bounds in extent_rows
    )
    return df.where(" OR ".join(predicates) or "false")
