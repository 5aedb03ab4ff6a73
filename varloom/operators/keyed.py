"""Join large tables on a single key, shuffling each table once.

Key sampling determines the execution plan but never affects the result. Non-skewed keys are
shuffled once per table, then aggregated and hash-joined within their partitions. A key is skewed
(flagged as ``crowded``) if the product of its row counts across tables is too large for one task.
Skewed keys are split off, aggregated before repartitioning, and handled by a salted join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.values import all_not_null, quoted
from varloom.operators.joins import round_up_to_parallelism, join_skewed, join_listing
from varloom.session import materialize

SAMPLE_FRACTION = 0.01

# Target input rows per task across all tables, which also bounds the size of its hash tables.
TASK_ROWS = 1_000_000

CROWDED_ROWS = 100_000

# Maximum number of key hashes to broadcast when prefiltering a much larger table before a shuffle.
MAX_FILTER_KEYS = 2_000_000
MIN_FILTER_GAIN = 4


@dataclass(frozen=True)
class JoinSide:
    """One input table of a ``KeyedJoin``.

    ``keep`` selects the deduplication strategy: all rows, distinct rows, or one row per join key
    and ``per`` columns with the maximum of every other column. With ``counted_as``, only the row
    count per key is joined, under that column name.

    ``like`` is an optional proxy table that is cheaper to scan and contains all the keys with a
    similar distribution. ``also_on`` lists extra columns on which a lookup must match the left side.
    """

    rows: DataFrame
    keep: Literal["all", "distinct", "greatest"] = "all"
    like: DataFrame | None = None
    also_on: Sequence[str] = ()
    per: Sequence[str] = ()
    counted_as: str | None = None

    @property
    def scanned(self) -> DataFrame:
        return self.rows if self.like is None else self.like

    @property
    def has_one_row_per_key(self) -> bool:
        return bool(self.counted_as) or (self.keep == "greatest" and not self.per)

    def where(self, condition: Column) -> JoinSide:
        proxy = None if self.like is None else self.like.where(condition)
        return replace(self, rows=self.rows.where(condition), like=proxy)


class KeyedJoin:
    """A left or inner join of ``left`` to each of ``lookups``. Null keys never match.

    ``rows`` is the result. ``multiplies`` is true if skewed keys caused a large fan-out.
    """

    def __init__(self, key: str, left: JoinSide, *lookups: JoinSide, how: str = "left"):
        self._key, self._how = key, how
        self.multiplies = False
        sides = [
            left if how == "left" else left.where(all_not_null(key)),
            *(side.where(all_not_null(key, *side.also_on)) for side in lookups),
        ]
        key_stats = self._sampled_keys(sides)
        totals = (F.zeroifnull(F.sum(f"size{i}")) for i in range(len(sides)))
        num_skewed_keys, *row_counts = key_stats.agg(
            F.count_if("crowded"), *totals
        ).first()
        self._tasks = round_up_to_parallelism(left.rows, sum(row_counts) / TASK_ROWS)
        sides = self._thinned(sides, row_counts)
        if num_skewed_keys:
            skewed_keys = materialize(
                key_stats.where("crowded").select("_hash"), "crowded-keys"
            )
            non_skewed_df = self._side_by_side(
                self._chosen(sides, skewed_keys, "left_anti")
            )
            skewed_df = self._in_tiles(self._chosen(sides, skewed_keys, "left_semi"))
            self.rows = non_skewed_df.unionByName(skewed_df)
        else:
            self.rows = self._side_by_side(sides)

    def _sampled_keys(self, sides: list[JoinSide]) -> DataFrame:
        """Return each sampled key's ``_hash``, estimated row count per side, and skew flag."""
        samples = (
            side.scanned.selectExpr(
                f"xxhash64({self._key}) AS _hash", f"{i} AS side"
            ).sample(SAMPLE_FRACTION, seed=i)
            for i, side in enumerate(sides)
        )
        sizes = [
            F.expr(f"count_if(side = {i}) / {SAMPLE_FRACTION}D")
            for i in range(len(sides))
        ]
        # A key's first sampled row only proves it exists, so don't scale it up to a hundred rows.
        join_size = math.prod(
            F.greatest(size + (1 - 1 / SAMPLE_FRACTION), F.lit(1)) for size in sizes
        )
        size_columns = (size.alias(f"size{i}") for i, size in enumerate(sizes))
        grouped = reduce(DataFrame.union, samples).groupBy("_hash")
        return grouped.agg((join_size > CROWDED_ROWS).alias("crowded"), *size_columns)

    def _chosen(
        self, sides: list[JoinSide], key_hashes: DataFrame, how: str
    ) -> list[JoinSide]:
        hashed = (
            side.rows.withColumn("_hash", F.xxhash64(self._key)) for side in sides
        )
        filtered = (
            join_listing(rows, key_hashes, ["_hash"], how).drop("_hash")
            for rows in hashed
        )
        return [replace(side, rows=rows) for side, rows in zip(sides, filtered)]

    def _thinned(
        self, sides: list[JoinSide], row_counts: list[float]
    ) -> list[JoinSide]:
        """If the left side is small, prefilter large lookups with a semi join on its key hashes."""
        left = sides[0].scanned
        is_large = [
            count > MIN_FILTER_GAIN * max(row_counts[0], CROWDED_ROWS)
            for count in row_counts
        ]
        if (
            not any(is_large)
            or row_counts[0] > MAX_FILTER_KEYS
            or left.count() > MAX_FILTER_KEYS
        ):
            return sides
        left_hashes = F.broadcast(left.select(F.xxhash64(self._key).alias("_wanted")))
        may_match = F.xxhash64(self._key) == F.col("_wanted")
        return [
            (
                replace(side, rows=side.rows.join(left_hashes, may_match, "left_semi"))
                if should_filter
                else side
            )
            for side, should_filter in zip(sides, is_large)
        ]

    def _side_by_side(self, sides: list[JoinSide]) -> DataFrame:
        rows, *lookups = (
            self._kept(side, side.rows.repartition(self._tasks, self._key))
            for side in sides
        )
        for side, lookup in zip(sides[1:], lookups):
            rows = self._join(rows, lookup.hint("shuffle_hash"), side.also_on)
        return rows

    def _in_tiles(self, sides: list[JoinSide]) -> DataFrame:
        rows, *lookups = (self._kept(side, side.rows) for side in sides)
        for side, lookup in zip(sides[1:], lookups):
            rows, num_added = join_skewed(
                rows, lookup, [self._key, *side.also_on], self._how
            )
            self.multiplies |= num_added > CROWDED_ROWS
        return rows

    def _kept(self, side: JoinSide, rows: DataFrame) -> DataFrame:
        if side.keep == "greatest":
            keys = [self._key, *side.per]
            value_columns = (quoted(name) for name in rows.columns if name not in keys)
            return rows.groupBy(*keys).agg(
                *(F.expr(f"max({name}) AS {name}") for name in value_columns)
            )
        if side.keep == "distinct":
            rows = rows.distinct()
        if side.counted_as:
            return rows.groupBy(self._key).agg(F.count("*").alias(side.counted_as))
        return rows

    def _join(
        self, rows: DataFrame, lookup: DataFrame, also_on: Sequence[str]
    ) -> DataFrame:
        aliases = {name: f"_lookup_{name}" for name in (self._key, *also_on)}
        predicates = [f"{self._key} = {aliases[self._key]}"]
        # Use <= and >= because = would make the column a join key and trigger another shuffle.
        predicates += [
            f"{name} <= {aliases[name]} AND {name} >= {aliases[name]}"
            for name in also_on
        ]
        condition = F.expr(" AND ".join(predicates))
        return rows.join(lookup.withColumnsRenamed(aliases), condition, self._how).drop(
            *aliases.values()
        )
