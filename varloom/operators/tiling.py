"""Partition rows evenly across tasks by genomic region, in genome or block order.

A *tile* is the rows of one region, or of one block within a region. Tiles are counted first and
then assigned to tasks in order, so the shuffle that co-locates rows and intervals also sorts the
output. The tile count scales with genome size, not data size: a human genome has 12,000 regions.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.values import quoted
from varloom.operators.bundles import repartition_bundled
from varloom.operators.joins import round_up_to_parallelism, tasks_for
from varloom.operators.names import create_local_df

# A region spans 2 ** REGION_BITS bases and fits in one task even with every possible substitution.
REGION_BITS = 18
TASK_ROWS = 1_000_000

# Skew threshold: a tile is split across tasks if it exceeds both this and the target rows per task.
CROWDED_ROWS = 250_000

# Only this many of the largest tiles are assigned explicitly. The rest are hash-partitioned.
MAX_TILES = 200_000


def site_region() -> Column:
    """Return the region containing the row's 1-based ``pos``."""
    return F.expr(f"shiftright(pos - 1, {REGION_BITS}) AS region")


class Tiling:
    """A partitioning plan that assigns ``rows``, or other rows at the same positions, to tasks.

    Tasks are ordered by ``order_by`` ('block_id', or 'chrom' by default), then by position.
    ``crowded`` is true if any skewed tile had to be split across multiple tasks.
    """

    def __init__(self, rows: DataFrame, order_by: str | None = None):
        self._spark = rows.sparkSession
        order_by = order_by or "chrom"
        sizes = (
            rows.withColumn("region", site_region())
            .groupBy(*_tile_keys(order_by))
            .count()
        )
        self._sizes = sizes.orderBy(F.desc("count")).limit(MAX_TILES).toArrow()
        self._complete = self._sizes.num_rows < MAX_TILES
        self._rows = sum(self._sizes["count"].to_pylist())
        self._tasks = round_up_to_parallelism(
            rows, max(tasks_for(rows), self._rows / TASK_ROWS)
        )
        self._in_bundles = False
        self._plan(order_by)

    def in_bundles(self) -> Tiling:
        """Return a copy of the plan with a compressed shuffle, using less disk but more CPU."""
        bundled = copy.copy(self)
        bundled._in_bundles = True
        return bundled

    def in_genome_order(self) -> Tiling:
        """Return a plan ordered by 'chrom' for the same rows, without recounting them."""
        replanned = copy.copy(self)
        replanned._plan("chrom")
        return replanned

    def distribute(
        self, rows: DataFrame, region_rows: DataFrame | None = None
    ) -> DataFrame:
        """Repartition rows by their assigned task.

        Each row of ``region_rows`` is replicated to every task that receives rows of its ``chrom``
        and ``region``. The result has the columns of both inputs.
        """
        # Salt with the source partition id to spread duplicate rows. It is stable across retries.
        salt = F.xxhash64(F.spark_partition_id(), *map(quoted, rows.columns))
        task = (
            F.col("task") + F.pmod(salt, "tasks").cast("int")
            if self.crowded
            else F.col("task")
        )
        assigned = rows.withColumn("region", site_region())
        if self._tiles:
            tiles = self._table()
            join_condition = [
                F.col(key).eqNullSafe(F.col(f"tile_{key}")) for key in self._keys
            ]
            assigned = assigned.join(tiles, join_condition, "left")
            task = F.coalesce(task, self._hashed_task())
        else:
            task = self._hashed_task()
        assigned = assigned.select(*map(quoted, rows.columns), task.alias("task"))
        if region_rows is not None:
            assigned = assigned.unionByName(
                self._accompanying(region_rows), allowMissingColumns=True
            )
        if self._in_bundles:
            return repartition_bundled(assigned, self._tasks)
        return assigned.repartitionById(self._tasks, "task").drop("task")

    def in_order(self, distributed: DataFrame, *tiebreakers: str) -> DataFrame:
        """Sort rows still partitioned by this plan, so output file names follow the sort order."""
        sort_keys = [self._by, "pos", *tiebreakers]
        if self.crowded or not self._complete:
            with_partition_id = distributed.withColumn("origin", F.spark_partition_id())
            distributed = with_partition_id.repartitionByRange(
                self._tasks, *sort_keys, "origin"
            ).drop("origin")
        return distributed.sortWithinPartitions(*sort_keys)

    def _plan(self, order_by: str) -> None:
        self._by, self._keys = order_by, _tile_keys(order_by)
        tiles = _sorted_tiles(self._sizes, self._keys)
        self._tiles = list(
            _assign_tiles_to_tasks(tiles, math.ceil(self._rows / self._tasks))
        )
        self.crowded = any(num_tasks > 1 for *_, num_tasks in self._tiles)

    def _table(self) -> DataFrame:
        key_fields = [
            f"tile_{key} {'bigint' if key == 'region' else 'string'}"
            for key in self._keys
        ]
        schema = ", ".join([*key_fields, "task int", "tasks int"])
        return F.broadcast(create_local_df(self._spark, self._tiles, schema))

    def _accompanying(self, region_rows: DataFrame) -> DataFrame:
        tasks = F.array() if self._complete else F.array(self._hashed_task())
        if self._tiles:
            tasks_by_region: dict[tuple, set[int]] = {}
            for *tile, first_task, num_tasks in self._tiles:
                region = tile[self._keys.index("chrom")], tile[1]
                tasks_by_region.setdefault(region, set()).update(
                    range(first_task, first_task + num_tasks)
                )
            assignments = create_local_df(
                self._spark,
                (
                    (*region, sorted(task_ids))
                    for region, task_ids in tasks_by_region.items()
                ),
                "chrom string, region bigint, planned array<int>",
            )
            region_rows = region_rows.join(
                F.broadcast(assignments), ["chrom", "region"], "left"
            )
            tasks = F.array_union(F.coalesce("planned", F.array()), tasks)
        return region_rows.withColumn("task", F.explode(tasks)).drop(
            "region", "planned"
        )

    def _hashed_task(self) -> Column:
        return F.expr(f"pmod(hash(chrom, region), {self._tasks})")


def _tile_keys(order_by: str) -> list[str]:
    return list(dict.fromkeys([order_by, "region", "chrom"]))


def _sorted_tiles(sizes: pa.Table, keys: list[str]) -> list[tuple]:
    """Return each tile's keys and row count, sorted by key."""
    tiles = (
        sizes.group_by(keys).aggregate([("count", "sum")]).select([*keys, "count_sum"])
    )
    tiles = tiles.sort_by(
        [(key, "ascending") for key in keys], null_placement="at_start"
    )
    return list(zip(*(column.to_pylist() for column in tiles.columns)))


def _assign_tiles_to_tasks(tiles: list[tuple], share: int) -> Iterator[tuple]:
    """Yield each sorted tile's keys, first task and task count, targeting ``share`` rows per task."""
    assigned_rows = 0
    for _, group in groupby(tiles, lambda tile: tile[:2]):
        # A block's rows on other chromosomes are co-located with its rows at the same positions.
        group = list(group)
        size = sum(size for *_, size in group)
        first_task, last_task = (
            assigned_rows // share,
            (assigned_rows + size - 1) // share,
        )
        num_tasks = last_task - first_task + 1 if size > max(share, CROWDED_ROWS) else 1
        yield from ((*keys, first_task, num_tasks) for *keys, _ in group)
        assigned_rows += size
