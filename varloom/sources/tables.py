"""Load, validate and fingerprint a job's input tables."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Sequence
from functools import cached_property, lru_cache
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varloom.errors import InputError
from varloom.files import FileSystemClient, FileStatus, literal_path
from varloom.functions.variants import block_id
from varloom.operators.coverage import Coverage
from varloom.operators.names import collect_listing, collect_distinct_names
from varloom.schema import CONSERVATION_TRACKS, REQUIRED_COLUMNS

# Above this many files, list the parent directories with Spark instead of fetching each status.
SINGLY_DESCRIBED_FILES = 200


class Tables:
    """Input tables by name, read from ``<folder>/<name>.parquet`` or supplied as DataFrames.

    Tables are loaded lazily on first access and validated for required columns.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **given: DataFrame
    ):
        self.spark = spark
        self._folder = folder
        self._opened = {
            name: require_columns(df, REQUIRED_COLUMNS[name], name)
            for name, df in given.items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if self._folder is None:
                raise InputError(f"the table {name} was not given")
            df = read_parquet(self.spark, f"{self._folder}/{name}.parquet")
            self._opened[name] = require_columns(df, REQUIRED_COLUMNS[name], name)
        return self._opened[name]

    def fingerprint(self, *names: str) -> str:
        """Return a hash that changes whenever the source files of any named table change."""
        return digest([fingerprint(self[name]) for name in names])

    @cached_property
    def cell_types(self) -> list[str]:
        """The cell-type track names, sorted by code point."""
        return self._listed(self["cell_types"].select("track"), "cell types")

    @cached_property
    def blocks(self) -> list[str]:
        """The block IDs in the manifest, sorted by code point."""
        return self._listed(self["ld_blocks"].select(block_id()), "blocks")

    @cached_property
    def tracks(self) -> list[str]:
        """The names of all tracks with at least one interval row, sorted by code point."""
        return collect_distinct_names(self["track_intervals"], "track")

    def coverage(self, tracks: Sequence[str]) -> Coverage:
        """Return the interval coverage for each of ``tracks``."""
        return Coverage.of_tracks(self["track_intervals"], tracks)

    @property
    def open_or_conserved(self) -> Coverage:
        """Coverage of cell-type tracks (``is_open``) and conservation tracks (``is_conserved``)."""
        return Coverage.of_groups(
            self["track_intervals"],
            is_open=self.cell_types,
            is_conserved=CONSERVATION_TRACKS,
        )

    @property
    def in_element(self) -> Coverage:
        """Coverage of all regulatory elements, labeled ``in_element``."""
        return Coverage.of_all(self["regulatory_elements"], "in_element")

    @staticmethod
    def _listed(names: DataFrame, description: str) -> list[str]:
        return sorted({row[0] for row in collect_listing(names, description)} - {None})


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a single Parquet file, or the ``*.parquet`` files in a directory."""
    fs = FileSystemClient(spark)
    path = fs.require(path)
    status = fs.describe(path)
    if status.is_file:
        return spark.read.schema(_get_cached_schema(spark, path, status)).parquet(
            literal_path(path)
        )
    return spark.read.parquet(literal_path(path), pathGlobFilter="*.parquet")


@lru_cache(maxsize=256)
def _get_cached_schema(
    spark: SparkSession, path: str, status: FileStatus
) -> StructType:
    """Infer a file's schema, cached by path and file status because inference runs a Spark job."""
    return spark.read.parquet(literal_path(path)).schema


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` if it has all ``columns``, or raise ``InputError`` listing the missing ones."""
    existing_columns = {column.lower() for column in df.columns}
    missing_columns = [
        column for column in columns if column.lower() not in existing_columns
    ]
    if missing_columns:
        raise InputError(
            f"the input {table_name} lacks the columns: {', '.join(missing_columns)}"
        )
    return df


def fingerprint(df: DataFrame) -> str:
    """Return a hash of the input file metadata of ``df``, or of its rows if it has no files."""
    paths = df.inputFiles()
    if not paths:
        return digest(df.agg(row_checksum()).first()[0])
    return file_fingerprint(df.sparkSession, map(unquote, paths))


def file_fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a hash of the files' paths, sizes and modification times."""
    fs, paths = FileSystemClient(spark), sorted(paths)
    if len(paths) <= SINGLY_DESCRIBED_FILES:
        return digest([(path, fs.describe(path)) for path in paths])
    parent_dirs = sorted({literal_path(path.rpartition("/")[0]) for path in paths})
    files_df = spark.read.load(
        parent_dirs, "binaryFile", recursiveFileLookup=True
    ).drop("content")
    return digest(paths, files_df.agg(row_checksum()).first()[0])


def row_checksum() -> Column:
    """Return an aggregate expression for an order-independent string checksum of a group's rows."""
    # Split each row hash into three 21-bit chunks and sum them separately to avoid overflow.
    sums = (
        f"sum(shiftright(xxhash64(*), {shift}) & {2**21 - 1})" for shift in (0, 21, 42)
    )
    return F.expr(f"concat_ws('-', {', '.join(sums)})")


def digest(*values: Any) -> str:
    return hashlib.sha256(json.dumps(values, sort_keys=True).encode()).hexdigest()[:32]
