"""Read existing Parquet results, such as per-block outputs, into a single DataFrame."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from varloom.errors import InputError
from varloom.files import REQUEST_THREADS, FileSystemClient, literal_path


def union_by_name(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union the Parquet inputs by column name.

    Missing columns are filled with nulls, and differing types are widened.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        _read_grouped_by_schema(spark, paths).values(),
    )


def union_strict(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union the Parquet inputs, raising ``InputError`` if column names, order or types differ."""
    dfs_by_path = _read_grouped_by_schema(spark, paths)
    first_path, first_df = next(iter(dfs_by_path.items()))
    for path, df in dfs_by_path.items():
        if df.dtypes != first_df.dtypes:
            raise InputError(
                f"{path} has the columns {_format_schema(df)}, "
                f"but the first input, {first_path}, has {_format_schema(first_df)}"
            )
    return reduce(DataFrame.union, dfs_by_path.values())


def _read_grouped_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, DataFrame]:
    """Group inputs by Parquet schema and return one DataFrame per group, keyed by its first path.

    Schemas are compared using one footer per input, which avoids running a Spark job for each.
    """
    if not paths:
        raise InputError("no inputs were given")
    paths = [str(path) for path in paths]
    fs = FileSystemClient(spark)
    with ThreadPoolExecutor(REQUEST_THREADS) as pool:
        schemas = pool.map(fs.parquet_layout, paths)
        paths_by_schema = defaultdict(list)
        for path, schema in zip(paths, schemas):
            paths_by_schema[schema].append(path)
    return {
        group[0]: spark.read.parquet(
            *map(literal_path, group), recursiveFileLookup=True
        )
        for group in paths_by_schema.values()
    }


def _format_schema(df: DataFrame) -> str:
    return "(" + ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes) + ")"
