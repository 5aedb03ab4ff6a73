"""Running aggregates over groups that are too large for one task.

A window over a whole chromosome runs in a single task. To avoid that, each group is split into
ordered chunks: windows run within chunks, and the cross-chunk window scans only one summary row
per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from varloom.operators.joins import join_lookup
from varloom.session import materialize

# A chunk spans 2 ** CHUNK_BITS bases, so it holds at most that many distinct positions.
CHUNK_BITS = 18


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows, or all following rows if ``backwards`` is set."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def from_the_end(self) -> RunningAggregate:
        return replace(self, backwards=True)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a running sum that is 0 when there are no preceding rows."""
    return RunningAggregate(
        value,
        F.sum,
        lambda carry, local_sum: F.zeroifnull(carry) + F.zeroifnull(local_sum),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group of ``keys``, excluding the current row.

    ``chunk`` must be non-decreasing when rows are sorted by ``order_by``. By default it buckets the
    first ordering column, a genomic coordinate, into fixed-width ranges.
    """
    chunk_keys = [*keys, "_chunk"]
    df = df.withColumn(
        "_chunk", F.shiftright(order_by[0], CHUNK_BITS) if chunk is None else chunk
    )
    summaries = df.groupBy(*chunk_keys).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    carryover = summaries.select(
        *chunk_keys,
        *(
            spec.aggregate(name)
            .over(_preceding_rows_window(keys, ["_chunk"], spec))
            .alias(f"_carried_{name}")
            for name, spec in aggregates.items()
        ),
    )
    result_columns = {
        name: spec.combine(
            F.col(f"_carried_{name}"),
            spec.aggregate(spec.value).over(
                _preceding_rows_window(chunk_keys, order_by, spec)
            ),
        )
        for name, spec in aggregates.items()
    }
    temp_columns = ["_chunk", *(f"_carried_{name}" for name in aggregates)]
    return (
        df.join(carryover, chunk_keys).withColumns(result_columns).drop(*temp_columns)
    )


def with_descending_cumulative_count(
    df: DataFrame, value_column: str, output_column: str
) -> tuple[DataFrame, int]:
    """Add ``output_column``, the number of rows whose ``value_column`` is at least this row's.

    Returns the DataFrame and the total row count. Ties are aggregated into one row first, and the
    distinct values are evenly range-partitioned, so skew cannot overload a task.
    """
    value_counts = df.groupBy(value_column).count().repartitionByRange(value_column)
    value_counts = materialize(
        value_counts.withColumn("part", F.spark_partition_id()), "tallies"
    )
    count_above = running_sum("count").from_the_end()
    counts = with_running_aggregates(
        value_counts, [], [value_column], F.col("part"), above=count_above
    )
    counts = counts.select(
        value_column, (F.col("above") + F.col("count")).alias(output_column)
    )
    total = value_counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
    return join_lookup(df, counts, [value_column], "inner"), total


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Transitively merge overlapping or adjacent valid intervals within each group of ``keys``.

    ``aggregates`` are applied in stages, so each must aggregate the column it is named after and be
    able to combine partial results, as a sum does.
    """
    keys = [*keys, "chrom"]
    chunk_keys = [*keys, "chunk"]
    agg_exprs = [F.max("end_pos").alias("end_pos")]
    agg_exprs += [aggregate.alias(name) for name, aggregate in aggregates.items()]

    starts = (
        intervals.groupBy(*keys, "start_pos")
        .agg(*agg_exprs)
        .withColumn("chunk", F.shiftright("start_pos", CHUNK_BITS))
    )
    local_runs = (
        _with_previous_run_bounds(
            starts, Window.partitionBy(*chunk_keys).orderBy("start_pos")
        )
        .groupBy(*chunk_keys, _run_start())
        .agg(*agg_exprs)
    )
    # Only a chunk's last run can extend into later chunks.
    last_runs = local_runs.groupBy(*chunk_keys).agg(
        F.max("start_pos").alias("start_pos"), F.max("end_pos").alias("end_pos")
    )
    carryover = _with_previous_run_bounds(
        last_runs, Window.partitionBy(*keys).orderBy("chunk")
    )
    return (
        local_runs.join(
            carryover.select(*chunk_keys, "open_start", "open_end"), chunk_keys
        )
        .groupBy(*keys, _run_start())
        .agg(*agg_exprs)
    )


def _with_previous_run_bounds(intervals: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the bounds of the last run formed by the preceding intervals."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    is_run_start = F.col("open_end").isNull() | (F.col("start_pos") > F.col("open_end"))
    return intervals.withColumn(
        "open_end", F.max("end_pos").over(preceding)
    ).withColumn(
        "open_start", F.max(F.when(is_run_start, F.col("start_pos"))).over(preceding)
    )


def _run_start() -> Column:
    continues_run = F.col("start_pos") <= F.col("open_end")
    start = F.when(continues_run, F.col("open_start")).otherwise(F.col("start_pos"))
    return start.alias("start_pos")


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str], spec: RunningAggregate
) -> WindowSpec:
    direction = F.desc if spec.backwards else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)
