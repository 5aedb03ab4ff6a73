"""Reader for stored annotated tables that infers their layout from the schema."""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import SparkSession
from pyspark.sql.types import IntegralType

from varloom.errors import InputError
from varloom.schema import BED_FIELDS, CONSERVATION_TRACKS
from varloom.sinks import layout
from varloom.sources.tables import read_parquet


class AnnotatedTable:
    """A Parquet table of variant, count and annotation columns, with canonical or source names.

    ``stored`` is the table as read from ``path``. ``rows`` uses canonical names and packs the count
    columns into a ``counts`` array, in ``tracks`` order. ``annotations`` lists the columns that
    follow the counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.stored = read_parquet(spark, path)
        variant_columns = self.stored.columns[: len(BED_FIELDS)]
        other_fields = self.stored.schema[len(BED_FIELDS) :]
        count_fields = list(
            takewhile(lambda f: isinstance(f.dataType, IntegralType), other_fields)
        )
        self.tracks = [
            field.metadata.get("track", field.name) for field in count_fields
        ]
        self.cell_types = self.tracks[: -len(CONSERVATION_TRACKS)]
        if self.tracks != [*self.cell_types, *CONSERVATION_TRACKS]:
            raise InputError(f"the input {path} is not an annotated table")
        self.count_type = count_fields[0].dataType.simpleString()
        df = layout.with_counts_array(
            self.stored, variant_columns[-1], len(count_fields)
        )
        self.rows = layout.with_canonical_names(df)
        self.annotations = self.rows.columns[len(BED_FIELDS) + 1 :]
