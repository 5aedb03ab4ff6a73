"""Partitioning and column layout transformations applied before writing."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.errors import InputError
from varloom.functions.depths import overlaps_to_dense_counts
from varloom.functions.values import quoted
from varloom.operators.names import resolve_track_column_names
from varloom.schema import (
    BED_FIELDS,
    CONSERVATION_TRACKS,
    ELEMENT_LABELS,
    EVIDENCE_FLAGS,
    EVIDENCE_KINDS,
    LABEL_FLAGS,
)

BYTE_LIMIT = 127
SHORT_LIMIT = 32_767

# "plain" (canonical) column names need no quoting in SQL; "source" names match the input files.
Naming = Literal["plain", "source"]
SOURCE_NAMES = (
    {"start_pos": "start", "end_pos": "end", "ref_allele": "ref", "alt_allele": "alt"}
    | dict(zip(EVIDENCE_FLAGS, EVIDENCE_KINDS))
    | dict(zip(LABEL_FLAGS, ELEMENT_LABELS))
)


def rebalance_by(df: DataFrame, key: str = "block_id") -> DataFrame:
    """Rebalance by ``key`` to reduce output files per key. Skewed keys are still split."""
    return df.hint("rebalance", key)


def count_type(overlaps_df: DataFrame) -> str:
    """Return the narrowest integer type that fits every count in ``overlaps``."""
    max_count = overlaps_df.agg(F.max(F.array_max("overlaps.depth"))).first()[0] or 0
    if max_count <= BYTE_LIMIT:
        return "tinyint"
    return "smallint" if max_count <= SHORT_LIMIT else "int"


def with_dense_counts(df: DataFrame, tracks: Sequence[str]) -> DataFrame:
    """Replace ``overlaps`` with ``counts``, a dense array with one element per track."""
    return df.select("*", overlaps_to_dense_counts(len(tracks))).drop("overlaps")


def with_track_columns(
    df: DataFrame, after_column: str, tracks: Sequence[str], data_type: str
) -> DataFrame:
    """Expand the ``counts`` array into one column per track, inserted after ``after_column``.

    If a track name cannot be used as the column name, it is stored in the column metadata.
    """
    others = [name for name in df.columns if name != "counts"]
    pos = others.index(after_column) + 1
    columns = resolve_track_column_names(tracks, others)
    counts = [
        f"CAST(counts[{index}] AS {data_type}) AS {quoted(column)}"
        for index, column in enumerate(columns)
    ]
    wide = df.selectExpr(
        *map(quoted, others[:pos]), *counts, *map(quoted, others[pos:])
    )
    renamed = {
        column: F.col(quoted(column)).alias(column, metadata={"track": track})
        for track, column in zip(tracks, columns)
        if column != track
    }
    return (
        wide.select([renamed.get(n, quoted(n)) for n in wide.columns])
        if renamed
        else wide
    )


def with_cell_counts(df: DataFrame, cell_types: Sequence[str]) -> DataFrame:
    """Split ``counts`` into ``cell_counts`` and one column per conservation track.

    The new columns take the position of ``counts``. The schema does not depend on the cell types.
    """
    pos = df.columns.index("counts")
    conservation_columns = [
        F.col("counts")[index].alias(track.lower())
        for index, track in enumerate(CONSERVATION_TRACKS, len(cell_types))
    ]
    return df.select(
        *map(quoted, df.columns[:pos]),
        F.slice("counts", 1, len(cell_types)).alias("cell_counts"),
        *conservation_columns,
        *map(quoted, df.columns[pos + 1 :]),
    )


def with_counts_array(df: DataFrame, after_column: str, num_tracks: int) -> DataFrame:
    """Pack the ``num_tracks`` columns following ``after_column`` into a ``counts`` array.

    This is the inverse of ``with_track_columns``.
    """
    pos = df.columns.index(after_column) + 1
    columns = [quoted(name) for name in df.columns]
    counts = f"CAST(array({', '.join(columns[pos : pos + num_tracks])}) AS array<int>) AS counts"
    return df.selectExpr(*columns[:pos], counts, *columns[pos + num_tracks :])


def with_source_names(annotated_df: DataFrame) -> DataFrame:
    """Rename columns to their BED and source names, such as ``start``, ``ChIP`` and ``CA-CTCF``."""
    return annotated_df.withColumnsRenamed(SOURCE_NAMES)


def with_canonical_names(annotated_df: DataFrame) -> DataFrame:
    """Rename columns to their canonical names, reversing ``with_source_names``."""
    return annotated_df.withColumnsRenamed(
        {source: name for name, source in SOURCE_NAMES.items()}
    )


def require_unique_source_names(
    tracks: Sequence[str], populations: Sequence[str]
) -> None:
    """Raise ``InputError`` if a track name collides with another column name.

    The check ignores case because Spark column names are case-insensitive.
    """
    columns = [
        *BED_FIELDS,
        *populations,
        *EVIDENCE_FLAGS,
        "am_pathogenicity",
        *LABEL_FLAGS,
    ]
    counts = Counter(
        name.lower() for name in (*tracks, *map(SOURCE_NAMES.get, columns, columns))
    )
    if collisions := [track for track in tracks if counts[track.lower()] > 1]:
        raise InputError(
            f"these tracks have the name of another column: {', '.join(collisions)}"
        )
