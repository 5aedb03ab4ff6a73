"""Per-track coverage of genomic sites, as depth counts or presence flags.

Rows and packed intervals are co-partitioned in one shuffle and sorted by genomic position. Each
task then runs a sweep line over Arrow batches, retaining only the active intervals. Row-interval
pairs are never materialized, so the cost is linear in the combined input size, regardless of
coverage depth or duplicate variants.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.functions import depths
from varloom.functions.batches import split_batches_by_key, drop_consecutive_duplicates
from varloom.functions.depths import DepthFormat
from varloom.functions.profiles import count_slots, has_slot
from varloom.functions.values import all_not_null, is_in, quoted
from varloom.operators import packs
from varloom.operators.joins import tasks_for
from varloom.operators.names import create_slot_table, create_local_df
from varloom.operators.packs import END, START
from varloom.operators.tiling import Tiling
from varloom.schema import INTERVAL_COLUMNS, SITE_COLUMNS
from varloom.session import materialize, run_concurrently

# Rows are processed in chunks of at most this many matrix cells (rows x tracks).
MAX_MATRIX_CELLS = 500_000

# Selections of up to this many tracks also get an explicit filter for predicate pushdown.
MAX_PUSHDOWN_NAMES = 10

# Maps (sorted rows, nearby intervals, slot count) to a matrix of shape (rows, slots).
MeasureFn = Callable[[pa.RecordBatch, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class Coverage:
    """Named interval sets. An interval's ``slot`` is the index of its set in ``names``."""

    intervals: DataFrame
    names: Sequence[str]
    packed: DataFrame | None = None

    @classmethod
    def of_tracks(
        cls, intervals: DataFrame, tracks: Sequence[str], column: str = "track"
    ) -> Coverage:
        """Create one interval set for each value of ``column`` listed in ``tracks``."""
        return cls(
            _assign_slots(intervals, column, [[track] for track in tracks]), tracks
        )

    @classmethod
    def of_groups(cls, intervals: DataFrame, **groups: Sequence[str]) -> Coverage:
        """Create one interval set for each named group of tracks."""
        return cls(
            _assign_slots(intervals, "track", list(groups.values())), list(groups)
        )

    @classmethod
    def of_all(cls, intervals: DataFrame, name: str) -> Coverage:
        """Create a single set containing all intervals."""
        return cls(intervals.selectExpr(*INTERVAL_COLUMNS, "0 AS slot"), [name])

    def __add__(self, other: Coverage) -> Coverage:
        reindexed = other.intervals.withColumn("slot", F.col("slot") + self.slots)
        return Coverage(self.intervals.union(reindexed), [*self.names, *other.names])

    @property
    def slots(self) -> int:
        return len(self.names)

    def prepared_for(self, sites: DataFrame) -> Coverage:
        """Pack and materialize the intervals for reuse across queries on these sites."""
        return replace(self, packed=materialize(self._packs(sites), "packs"))

    def planned_for(self, sites: DataFrame) -> Coverage:
        """Eagerly plan the interval packing for a single later query on these sites."""
        return replace(self, packed=self._packs(sites))

    def measure(
        self,
        df: DataFrame,
        form: DepthFormat,
        tiling: Tiling | None = None,
        distinct: bool = False,
        gauge: MeasureFn = packs.site_depths,
    ) -> DataFrame:
        """Add a column with each row's coverage depth per interval set, encoded as ``form``.

        The output is partitioned by ``tiling``. With ``distinct``, rows are deduplicated and must
        not contain nulls. Pass a custom ``gauge`` to compute a metric other than depth.
        """
        tiling, packed = run_concurrently(
            df.sparkSession, lambda: tiling or Tiling(df), partial(self._packs, df)
        )
        if distinct and tiling.crowded:
            df = df.distinct()
        tiebreakers = [
            quoted(name) for name in df.columns if distinct and name not in SITE_COLUMNS
        ]
        sorted_df = tiling.distribute(df, packed).sortWithinPartitions(
            *SITE_COLUMNS, *tiebreakers
        )
        return sorted_df.mapInArrow(
            partial(
                _measure_rows,
                slots=self.slots,
                form=form,
                distinct=distinct,
                gauge=gauge,
            ),
            f"{sorted_df.drop('pack').schema.toDDL()}, {form.name} {form.data_type}",
        )

    def with_totals(self, df: DataFrame, tiling: Tiling | None = None) -> DataFrame:
        """Add one coverage depth column per interval set, named after the set."""
        return self._as_totals(self.measure(df, depths.COUNTS, tiling))

    def of_distinct(
        self, df: DataFrame, columns: Sequence[str], form: DepthFormat
    ) -> DataFrame:
        """Run ``measure`` on distinct, non-null ``columns``, which must include the site."""
        return self.measure(
            df.where(all_not_null(*columns)).select(*columns), form, distinct=True
        )

    def totals(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return distinct rows of ``columns`` with a depth column named after each set."""
        return self._as_totals(self.of_distinct(df, columns, depths.COUNTS))

    def profiles(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return distinct rows of ``columns`` with a ``profile`` bitmask of the covering sets."""
        return self.of_distinct(df, columns, depths.PROFILE)

    def slot_lists(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return distinct rows of ``columns`` with the sorted ``slots`` of the covering sets."""
        return self.of_distinct(df, columns, depths.SLOTS)

    def flags(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return distinct rows of ``columns`` with a coverage flag named after each set."""
        flags = (has_slot(slot).alias(name) for slot, name in enumerate(self.names))
        return self.profiles(df, columns).select(*columns, *flags)

    def covered(
        self, df: DataFrame, columns: Sequence[str] = SITE_COLUMNS
    ) -> DataFrame:
        """Return the ``profiles`` rows covered by at least one set."""
        return self.profiles(df, columns).where(count_slots(self.slots) > 0)

    def sweep(
        self,
        summarise: Callable[[str, np.ndarray], pa.RecordBatch],
        schema: str,
        combine: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
    ) -> DataFrame:
        """Call ``summarise(chrom, intervals)`` on the flattened intervals of complete regions.

        ``combine`` optionally merges the summaries within each partition.
        """
        return (
            self._packs(None)
            .repartition(tasks_for(self.intervals), "chrom", "region")
            .sortWithinPartitions(*SITE_COLUMNS)
            .mapInArrow(
                lambda batches: combine(_summarise_regions(batches, summarise)), schema
            )
        )

    def named(self, df: DataFrame, output_column: str = "track") -> DataFrame:
        """Add the set name for each row's ``slot``, or null if the slot is null."""
        slot_names = create_slot_table(df.sparkSession, self.names, output_column)
        return df.join(F.broadcast(slot_names), "slot", "left")

    def _packs(self, sites: DataFrame | None) -> DataFrame:
        return (
            packs.pack_intervals(self.intervals, sites)
            if self.packed is None
            else self.packed
        )

    def _as_totals(self, counts_df: DataFrame) -> DataFrame:
        totals = {name: F.col("counts")[slot] for slot, name in enumerate(self.names)}
        return counts_df.withColumns(totals).drop("counts")


def _assign_slots(
    intervals: DataFrame, column: str, groups: Sequence[Sequence[str]]
) -> DataFrame:
    members = [(slot, name) for slot, names in enumerate(groups) for name in names]
    if len(members) <= MAX_PUSHDOWN_NAMES:
        intervals = intervals.where(is_in(column, (name for _, name in members)))
    slot_lookup = create_local_df(
        intervals.sparkSession, members, f"slot int, {column} string"
    )
    return intervals.join(F.broadcast(slot_lookup), column).select(
        *INTERVAL_COLUMNS, "slot"
    )


def _measure_rows(
    batches: Iterator[pa.RecordBatch],
    slots: int,
    form: DepthFormat,
    distinct: bool,
    gauge: MeasureFn,
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(MAX_MATRIX_CELLS // max(slots, 1), 1)
    previous_row = None
    for rows, intervals in _iter_rows_with_intervals(batches):
        if distinct:
            rows, previous_row = (
                drop_consecutive_duplicates(rows, previous_row),
                rows[-1:],
            )
        for offset in range(0, len(rows), chunk_size):
            chunk = rows.slice(offset, chunk_size)
            yield chunk.append_column(
                form.name, form.encode(gauge(chunk, intervals, slots))
            )


def _iter_rows_with_intervals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of sorted rows, each with the active intervals of its regions."""
    current_chrom = None
    active = packs.EMPTY_INTERVALS
    flattened_count = 0
    for chrom, batch in split_batches_by_key("chrom", batches):
        active = packs.append_unpacked_intervals(
            active if chrom == current_chrom else packs.EMPTY_INTERVALS, batch
        )
        rows = batch.drop_columns("pack").filter(batch["pack"].is_null())
        if len(rows):
            yield rows, active
        current_chrom = chrom
        active = active[active[:, END] >= (batch["pos"][-1].as_py() or 0)]
        flattened_count = min(flattened_count, len(active))
        # Flatten only once the buffer doubles, to avoid re-sorting a dense region on every batch.
        if len(active) > max(packs.PILE_INTERVALS, 2 * flattened_count):
            active = packs.flatten_intervals(active)
            flattened_count = len(active)


def _summarise_regions(
    batches: Iterator[pa.RecordBatch],
    summarise: Callable[[str, np.ndarray], pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_chrom = None
    pending = packs.EMPTY_INTERVALS
    flattened_count = 0
    for chrom, batch in split_batches_by_key("chrom", batches):
        if chrom != current_chrom and len(pending):
            yield summarise(current_chrom, packs.flatten_intervals(pending))
            pending = packs.EMPTY_INTERVALS
            flattened_count = 0
        current_chrom = chrom
        pending = packs.append_unpacked_intervals(pending, batch)
        if len(pending) < 2 * flattened_count:
            continue
        intervals = packs.flatten_intervals(pending)
        # The next batch may contain more packs for the last region.
        in_last_region = intervals[:, START] >= batch["pos"][-1].as_py()
        if not in_last_region.all():
            yield summarise(chrom, intervals[~in_last_region])
        pending = intervals[in_last_region]
        flattened_count = in_last_region.sum()
    if len(pending):
        yield summarise(current_chrom, packs.flatten_intervals(pending))
