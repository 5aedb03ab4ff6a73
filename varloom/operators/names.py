"""Helpers for small name lists, such as tracks and blocks, that define columns and directories."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varloom.errors import InputError
from varloom.schema import CONSERVATION_TRACKS

# Each name becomes a column or a directory, so a longer list means the wrong column was passed.
MAX_NAMES = 200_000


def collect_listing(listing: DataFrame, description: str) -> list[Row]:
    """Collect a DataFrame with one row per track, block or file to the driver.

    Raises ``InputError`` if it has more than ``MAX_NAMES`` rows.
    """
    rows = listing.take(MAX_NAMES + 1)
    if len(rows) > MAX_NAMES:
        raise InputError(f"there are more than {MAX_NAMES:,} {description}")
    return rows


def collect_distinct_names(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct non-null values of a name column, sorted by code point."""
    names = df.select(column).where(F.col(column).isNotNull()).distinct()
    return sorted(row[0] for row in collect_listing(names, f"values of {column}"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_annotation_tracks(cell_types: Sequence[str]) -> list[str]:
    """Return the tracks counted in an annotation, in column order."""
    return [*cell_types, *CONSERVATION_TRACKS]


def create_slot_table(
    spark: SparkSession, names: Sequence[str], column: str = "track"
) -> DataFrame:
    """Create a DataFrame that maps each name to its list index, ``slot``."""
    return create_local_df(spark, enumerate(names), f"slot int, {column} string")


def resolve_track_column_names(
    tracks: Sequence[str], existing_columns: Iterable[str]
) -> list[str]:
    """Return a unique column name for each track, appending ``_track`` only on a collision.

    Spark column names are case-insensitive, so a track ``TF`` would otherwise collide with the
    element flag ``tf``.
    """
    used_names = {name.lower() for name in existing_columns}
    track_names = {track.lower() for track in tracks}
    columns = []
    for track in tracks:
        name = track
        while name.lower() in used_names or (
            name != track and name.lower() in track_names
        ):
            name += "_track"
        used_names.add(name.lower())
        columns.append(name)
    return columns
