"""An incremental passage index, stored as a logarithmic number of suffix arrays.

Each new batch gets its own suffix array, which is scanned against every existing level for long
matches. Levels with the same number of batches are then merged, like carries in a binary counter
(Bentley and Saxe, "Decomposable searching problems", 1980). After n batches there are at most
log2(n) + 1 levels, and the same bound applies to the number of merges per suffix.

A level is a Parquet table with one row per shard. Passages are partitioned by anchor, so identical
windows are always in the same shard, and a task loads one shard at a time.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varloom.errors import InputError
from varloom.files import FileSystemClient, literal_path
from varloom.llm.frames import step_settings
from varloom.llm.texts import TextBuffer, count_remaining_in_segment, mark_run_starts
from varloom.operators.names import create_local_df

_LEVEL_SCHEMA = """shard long, batches int, passages array<struct<key binary, start int, data binary>>,
    suffixes binary, repeats array<struct<key binary, start int, end int>>"""
_OFFSET_DTYPE = np.dtype("<i4")


class SuffixIndex:
    """An index of repeated ``window``-byte substrings, stored in ``folder`` and created if missing.

    Choose ``shards`` so that each holds about 100,000 windows. Batch n writes its own table and is
    committed once the marker file ``batch-n`` points to it. The index can therefore be reopened
    and resumed, even after an interruption mid-batch.
    """

    def __init__(self, spark: SparkSession, folder: str, window: int, shards: int):
        self._spark = spark
        self._folder = folder
        self._window = window
        self._shards = shards
        fs = FileSystemClient(spark)
        path = f"{folder}/settings.json"
        settings = json.dumps({"window": window, "shards": shards})
        if not fs.exists(path):
            fs.publish_text(path, settings)
        elif fs.read_text(path) != settings:
            raise InputError(
                f"the index in {folder} was made with {fs.read_text(path)}"
            )
        self.batches = 0
        while fs.exists(self._record(self.batches + 1)):
            self.batches += 1

    def level_sizes(self) -> list[int]:
        """Return the number of batches in each level, oldest first."""
        bits = reversed(range(self.batches.bit_length()))
        return [1 << bit for bit in bits if self.batches >> bit & 1]

    def add(self, passages: DataFrame) -> DataFrame:
        """Index a batch of ``(key, start, data, anchor)`` rows and return the repeats found.

        A repeat ``(key, start, end)`` is a byte range, in this batch or an earlier one, in which
        every window also occurs elsewhere. Repeats may overlap and may be reported more than once.
        """
        window = self._window
        schema = StructType.fromDDL(_LEVEL_SCHEMA)
        arrow_schema = to_arrow_schema(schema)
        merged_batches = (self.batches + 1) & -(self.batches + 1)

        def update_shard(
            shard_key: tuple, batch: pa.Table, levels: pa.Table
        ) -> pa.Table:
            new = merged = LevelShard.build(
                batch.select(["key", "start", "data"]), window
            )
            repeats = [new.spans(new.repeated())]
            levels = levels.sort_by("batches")
            for row in range(len(levels)):
                old = LevelShard.load(
                    levels["passages"][row], levels["suffixes"][row], window
                )
                new_matches, old_matches = new.scan(old)
                repeats += [new.spans(new_matches), old.spans(old_matches)]
                if levels["batches"][row].as_py() < merged_batches:
                    merged = old.merge(merged)
            columns = {
                "shard": [shard_key[0].as_py()],
                "batches": [merged_batches],
                "passages": _to_single_list_array(merged.passages),
                "suffixes": [merged.suffixes.astype(_OFFSET_DTYPE).tobytes()],
                "repeats": _to_single_list_array(pa.concat_tables(repeats)),
            }
            return pa.table(columns).cast(arrow_schema)

        shard = F.pmod("anchor", F.lit(self._shards)).alias("shard")
        batch = passages.select(shard, "key", "start", "data").groupBy("shard")
        updated = batch.cogroup(self._levels().groupBy("shard")).applyInArrow(
            update_shard, schema
        )
        table_name = f"level-{uuid.uuid4().hex}"
        with step_settings(self._spark):
            updated.write.parquet(f"{self._folder}/{table_name}")
        FileSystemClient(self._spark).publish_text(
            self._record(self.batches + 1), table_name
        )
        self.batches += 1
        return self._read(self.batches).select(F.inline("repeats"))

    def _levels(self) -> DataFrame:
        """Read all current levels. Each is stored in the table written by its latest batch."""
        tables = [
            self._read(last_batch)
            for last_batch in np.cumsum(self.level_sizes(), dtype=int)
        ]
        levels = reduce(
            DataFrame.union, tables, create_local_df(self._spark, [], _LEVEL_SCHEMA)
        )
        return levels.drop("repeats")

    def _read(self, batch_id: int) -> DataFrame:
        table_name = FileSystemClient(self._spark).read_text(self._record(batch_id))
        return self._spark.read.schema(_LEVEL_SCHEMA).parquet(
            literal_path(f"{self._folder}/{table_name}")
        )

    def _record(self, batch_id: int) -> str:
        return f"{self._folder}/batch-{batch_id}"


class LevelShard(NamedTuple):
    """One shard of a level: passages and their window offsets, sorted bytewise by content."""

    passages: pa.Table
    suffixes: np.ndarray
    window: int

    @classmethod
    def build(cls, passages: pa.Table, window: int) -> LevelShard:
        offsets = TextBuffer.of(passages["data"].combine_chunks()).offsets
        unsorted = cls(
            passages,
            np.flatnonzero(count_remaining_in_segment(offsets) >= window),
            window,
        )
        order = np.argsort(unsorted.windows(), kind="stable")
        return cls(passages, unsorted.suffixes[order], window)

    @classmethod
    def load(
        cls, passages: pa.ListScalar, suffixes: pa.BinaryScalar, window: int
    ) -> LevelShard:
        table = pa.table(passages.values.flatten(), ["key", "start", "data"])
        return cls(table, np.frombuffer(suffixes.as_py(), _OFFSET_DTYPE), window)

    def texts(self) -> TextBuffer:
        return TextBuffer.of(self.passages["data"].combine_chunks())

    def windows(self) -> np.ndarray:
        """Return the first ``window`` bytes of each suffix, as strings that compare bytewise."""
        padded = np.concatenate([self.texts().data, np.zeros(self.window, np.uint8)])
        return sliding_window_view(padded, self.window)[self.suffixes].view(
            f"S{self.window}"
        )[:, 0]

    def repeated(self) -> np.ndarray:
        """Return the suffixes whose window occurs more than once in this shard."""
        is_run_start = mark_run_starts(self.windows())
        return self.suffixes[~(is_run_start & np.roll(is_run_start, -1))]

    def scan(self, other: LevelShard) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes of this shard and of ``other`` whose windows match.

        Only one of several equal suffixes in ``other`` is returned, as they already match each other.
        """
        windows = self.windows()
        other_windows = other.windows()
        positions = np.searchsorted(other_windows, windows)
        n_in_bounds = np.searchsorted(positions, len(other_windows))
        matched = np.flatnonzero(
            other_windows[positions[:n_in_bounds]] == windows[:n_in_bounds]
        )
        return self.suffixes[matched], other.suffixes[positions[matched]]

    def merge(self, other: LevelShard) -> LevelShard:
        positions = np.searchsorted(self.windows(), other.windows())
        suffixes = np.insert(
            self.suffixes, positions, other.suffixes + len(self.texts().data)
        )
        return LevelShard(
            pa.concat_tables([self.passages, other.passages]), suffixes, self.window
        )

    def spans(self, suffixes: np.ndarray) -> pa.Table:
        """Return ``(key, start, end)`` for each run of consecutive windows in ``suffixes``."""
        suffixes = np.sort(suffixes)
        offsets = self.texts().offsets
        is_run_start = np.diff(suffixes, prepend=-2) > 1
        run_starts = suffixes[is_run_start]
        run_ends = suffixes[np.roll(is_run_start, -1)]
        rows = np.searchsorted(offsets, run_starts, "right") - 1
        shift = self.passages["start"].to_numpy()[rows] - offsets[rows]
        bounds = [
            (pos + shift).astype(np.int32)
            for pos in (run_starts, run_ends + self.window)
        ]
        return pa.table(
            [self.passages["key"].take(rows), *bounds], ["key", "start", "end"]
        )


def _to_single_list_array(table: pa.Table) -> pa.ListArray:
    columns = [column.combine_chunks() for column in table.columns]
    return pa.ListArray.from_arrays(
        [0, len(table)], pa.StructArray.from_arrays(columns, table.column_names)
    )
