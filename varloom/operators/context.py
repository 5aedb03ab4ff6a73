"""Annotate variants with a summary of overlapping tracks and regulatory elements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from varloom.functions.profiles import count_slots, has_slot
from varloom.operators.coverage import Coverage
from varloom.operators.names import get_annotation_tracks
from varloom.schema import (
    CONSERVATION_TRACKS,
    ELEMENT_LABELS,
    LABEL_FLAGS,
    VARIANT_COLUMNS,
)

CONSERVATION_FLAGS = tuple(f"in_{track.lower()}" for track in CONSERVATION_TRACKS)


def annotate_variant_context(
    variants: DataFrame,
    intervals: DataFrame,
    cell_types: Sequence[str],
    elements: DataFrame,
) -> DataFrame:
    """Return distinct variants with ``open_cell_types``, conservation and element class flags."""
    coverage = Coverage.of_tracks(intervals, get_annotation_tracks(cell_types))
    coverage += Coverage.of_tracks(elements, ELEMENT_LABELS, "ccre_label")
    flag_slots = enumerate((*CONSERVATION_FLAGS, *LABEL_FLAGS), len(cell_types))
    return coverage.profiles(variants, VARIANT_COLUMNS).select(
        *VARIANT_COLUMNS,
        count_slots(len(cell_types)).alias("open_cell_types"),
        *(has_slot(slot).alias(flag) for slot, flag in flag_slots),
    )
