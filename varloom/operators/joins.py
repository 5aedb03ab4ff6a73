"""Skew-tolerant joins and partition sizing helpers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.session import materialize

# Target compressed input size per task after a shuffle.
TASK_BYTES = 32 * 1024 * 1024

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 200_000

# A tile produces about TILE_ROWS ** 2 row pairs, and a task processes about TASK_TILES tiles.
TILE_ROWS = 128
TASK_TILES = 32


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a lookup with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no later step reuses the join's partitioning. A lookup just aggregated by its key,
    or a second join on the same key, silently disables this. Adding a join column derived from the
    keys forces dedicated shuffles, so the skew join optimization always applies.
    """
    key_hash = F.hash(*keys)
    return (
        rows.withColumn("_route", key_hash)
        .join(lookup.withColumn("_route", key_hash), ["_route", *keys], how)
        .drop("_route")
    )


def join_listing(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a per-block or per-file lookup, by broadcast if small or else with ``join_lookup``."""
    collected = lookup.limit(BROADCAST_ROWS + 1).toArrow()
    if collected.num_rows > BROADCAST_ROWS:
        return join_lookup(rows, lookup, keys, how)
    lookup = rows.sparkSession.createDataFrame(collected, lookup.schema)
    return rows.join(F.broadcast(lookup), list(keys), how)


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> tuple[DataFrame, float]:
    """Run a salted left or inner join, returning the result and the row count added by fan-out.

    Keys may be skewed on both sides. Each key's cross product is split into a grid of tiles. A left
    row is replicated across one grid row and a right row across one grid column, so each pair
    matches exactly once.
    """
    # Materialized row IDs distinguish duplicate rows and keep the salt stable across task retries.
    salt = F.xxhash64(F.monotonically_increasing_id())
    rows, lookup = (
        materialize(df.withColumn("_lot", salt), "crowded") for df in (rows, lookup)
    )
    left_counts, right_counts = (
        df.groupBy(*keys).agg(F.count("*").cast("double").alias(name))
        for df, name in ((rows, "_own"), (lookup, "_theirs"))
    )
    key_counts = materialize(left_counts.join(right_counts, list(keys)), "crowds")
    num_pairs = F.col("_own") * F.col("_theirs")
    total_pairs, num_matched = key_counts.agg(
        F.zeroifnull(F.sum(num_pairs)), F.zeroifnull(F.sum("_own"))
    ).first()
    num_partitions = round_up_to_parallelism(
        rows, total_pairs / TILE_ROWS**2 / TASK_TILES
    )

    num_tiles = F.ceil(num_pairs / TILE_ROWS**2)
    grid = {"_row": F.least(F.ceil(F.col("_own") / TILE_ROWS), num_tiles)}
    grid["_column"] = F.ceil(num_tiles / grid["_row"])

    def salt_and_replicate(
        df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        return (
            join_listing(df, key_counts, keys, "inner")
            .withColumn(salt_axis, F.pmod("_lot", grid[salt_axis]))
            .withColumn(
                replica_axis, F.explode(F.sequence(F.lit(0), grid[replica_axis] - 1))
            )
            .drop("_lot", "_own", "_theirs")
            .repartition(num_partitions, *keys, *grid)
        )

    salted_lookup = salt_and_replicate(lookup, "_column", "_row").hint("merge")
    joined = (
        salt_and_replicate(rows, "_row", "_column")
        .join(salted_lookup, [*keys, *grid])
        .drop(*grid)
    )
    if how == "left":
        unmatched = join_listing(rows, key_counts, keys, "left_anti").drop("_lot")
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined, total_pairs - num_matched


def tasks_for(df: DataFrame, task_bytes: int = TASK_BYTES) -> int:
    """Estimate the task count for a DataFrame from the size of its source files."""
    return round_up_to_parallelism(df, estimate_source_bytes(df) / task_bytes)


def round_up_to_parallelism(df: DataFrame, num_tasks: float) -> int:
    """Round ``num_tasks`` up to a positive multiple of the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return parallelism * max(math.ceil(num_tasks / parallelism), 1)


def estimate_source_bytes(df: DataFrame) -> int:
    """Sum the size estimates of the logical plan's leaf nodes, ignoring unknown sizes."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(size for size in sizes if size != unknown_size)
