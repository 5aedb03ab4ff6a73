"""Jobs that union separate Parquet results into a single table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from varloom.sinks.outputs import Outputs
from varloom.sources.results import union_by_name, union_strict


def collate_by_name(
    spark: SparkSession, inputs: Sequence[str], output: str | None = None
) -> DataFrame:
    """Union results by name, allowing reordered or missing columns. Does not deduplicate."""
    return Outputs(spark, output).collated().write(union_by_name(spark, inputs)).read()


def collate_strict(
    spark: SparkSession, inputs: Sequence[str], output: str | None = None
) -> DataFrame:
    """Union results with identical schemas. A mismatch fails before writing and names the input."""
    return Outputs(spark, output).collated().write(union_strict(spark, inputs)).read()
