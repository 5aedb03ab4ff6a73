"""Readers for Parquet lookup tables: allele frequencies and the rsid crosswalk."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.errors import InputError
from varloom.files import FileSystemClient, literal_path
from varloom.operators.lookups import (
    UNMEASURED_ON,
    narrow_frequency,
    get_population_columns,
)
from varloom.operators.names import collect_distinct_names, create_local_df
from varloom.schema import REQUIRED_COLUMNS, TABLE_SCHEMAS
from varloom.session import run_concurrently
from varloom.sources.tables import read_parquet, require_columns


def read_frequency_files(
    spark: SparkSession, prefix: str, chroms: Iterable[str]
) -> DataFrame:
    """Read all columns of ``<prefix><chrom>.parquet`` for the given chromosomes.

    ``chrom`` identifies each row's source file. Missing files are skipped, but ``InputError`` is
    raised if all are missing. Schemas may differ, so the files are unioned by column name. Each
    population column's metadata lists any chromosomes whose files lack that column.
    """
    folder, _, stem = str(prefix).rpartition("/")
    folder = folder or "."
    available_files = {
        unquote(name): name for name in FileSystemClient(spark).names(folder)
    }
    expected_files = {chrom: f"{stem}{chrom}.parquet" for chrom in chroms}
    paths = {
        chrom: literal_path(f"{folder}/{available_files[name]}")
        for chrom, name in expected_files.items()
        if name in available_files
    }
    if not expected_files:
        return create_local_df(spark, [], TABLE_SCHEMAS["allele_frequencies"])
    if not paths:
        raise InputError(
            f"no file is named like {folder}/{min(expected_files.values())}"
        )

    def read(chrom: str) -> DataFrame:
        df = spark.read.parquet(paths[chrom], recursiveFileLookup=True)
        df = require_columns(df, ["variant_id"], paths[chrom]).withColumn(
            "chrom", F.lit(chrom)
        )
        return df.withColumns(
            {name: narrow_frequency(name) for name in get_population_columns(df)}
        )

    dfs = dict(
        zip(paths, run_concurrently(spark, *(partial(read, chrom) for chrom in paths)))
    )
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs.values()
    )
    columns = {
        chrom: {name.lower() for name in df.columns} for chrom, df in dfs.items()
    }
    for name in get_population_columns(combined_df):
        if missing_chroms := [
            chrom for chrom in columns if name.lower() not in columns[chrom]
        ]:
            combined_df = combined_df.withMetadata(
                name, {UNMEASURED_ON: missing_chroms}
            )
    return combined_df


def load_population_frequencies(manifest: DataFrame, prefix: str) -> DataFrame:
    """Load single-precision population frequencies for the manifest's chromosomes.

    Missing values are not filled.
    """
    chroms = collect_distinct_names(manifest, "chrom")
    frequencies = read_frequency_files(manifest.sparkSession, prefix, chroms)
    population_columns = map(narrow_frequency, get_population_columns(frequencies))
    return frequencies.select("chrom", "variant_id", *population_columns)


def read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Read a crosswalk file or folder, accepting ``RSID`` and ``ID`` as column aliases."""
    crosswalk = read_parquet(spark, path).withColumnRenamed("RSID", "rsid")
    if "variant_id" not in crosswalk.columns:
        crosswalk = crosswalk.withColumnRenamed("ID", "variant_id")
    return require_columns(crosswalk, REQUIRED_COLUMNS["rsid_crosswalk"], path)
