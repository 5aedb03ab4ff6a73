"""Read plain or gzipped text files into a DataFrame of numbered lines."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varloom.files import FileSystemClient, literal_path
from varloom.functions.batches import split_batches_by_key
from varloom.operators.joins import join_listing
from varloom.operators.names import create_local_df
from varloom.schema import TABLE_SCHEMAS
from varloom.session import materialize, new_shared_path

_URI_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"

# Metadata files and folders that Spark, Hadoop and the stores write alongside the data.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_history|\..*\.crc"
)


def scan_text(
    spark: SparkSession, files: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``(uri, split, serial, line_text)`` rows and a map of file to ``uri_to_path(uri)``.

    Within a file, line order is given by ``split`` and then ``serial``. Spark skips files whose
    names start with a dot or an underscore, so those are read from temporary copies.
    """
    read_paths = {file: file for file in files}
    if hidden_files := [
        file for file in files if file.rpartition("/")[2].startswith(("_", "."))
    ]:
        fs = FileSystemClient(spark)
        scratch_folder = new_shared_path(spark, "scratch/hidden")
        fs.make_scratch_folder(scratch_folder)
        for index, file in enumerate(hidden_files):
            read_paths[file] = fs.qualified(
                f"{scratch_folder}/{index}{file.rpartition('/')[2]}"
            )
            fs.copy(file, read_paths[file])
    lines = spark.read.text(
        [literal_path(path) for path in read_paths.values()]
    ).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    return lines, {file: _strip_scheme(path) for file, path in read_paths.items()}


def uri_to_path(uri: str) -> Column:
    """Strip the scheme and authority from a URI column and percent-decode it, preserving ``+``."""
    return F.url_decode(
        F.replace(
            F.regexp_replace(uri, _URI_SCHEME_PATTERN, ""), F.lit("+"), F.lit("%2B")
        )
    )


def list_files_recursive(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each data file at or under ``path`` to its relative path. ``path`` must exist."""
    fs = FileSystemClient(spark)
    root = _strip_scheme(fs.qualified(fs.require(path)))
    data_files = fs.walk([str(path)], _METADATA_FILE_PATTERN.fullmatch)
    return {
        file: _strip_scheme(file).removeprefix(root).lstrip("/") for file in data_files
    }


def list_data_files(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """List the data files at or under ``paths``, all of which must exist."""
    fs = FileSystemClient(spark)
    return fs.walk(list(map(fs.require, paths)), _METADATA_FILE_PATTERN.fullmatch)


def read_lines(spark: SparkSession, path_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Read ``(file_path, line_no, line_text)`` rows from pairs of physical and logical paths.

    Files that share a logical path (``file_path``) are concatenated in name order. An empty logical
    file yields one row with ``line_no`` 0. Lines are numbered within each split and then offset by
    the line count of earlier splits, so an uncompressed file need not go through a single task.
    """
    if not path_pairs:
        return create_local_df(spark, [], TABLE_SCHEMAS["landed_lines"])
    lines, read_paths = scan_text(spark, sorted({file for file, _ in path_pairs}))
    # Materialize to make the generated ids stable. This also decompresses non-splittable gzip.
    lines = materialize(lines, "lines")

    files = [(read_paths[file], logical_path) for file, logical_path in path_pairs]
    split_stats_df = (
        lines.groupBy("uri", "split")
        .agg(F.min("serial").alias("first_serial"), F.count("*").alias("lines"))
        .withColumn("file", uri_to_path("uri"))
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("uri", "split")
    )
    offset = cumulative_lines - F.col("lines") - F.col("first_serial") + 1
    splits = materialize(
        create_local_df(spark, files, "file string, file_path string")
        .join(split_stats_df, "file", "left")
        .select("uri", "split", "file_path", offset.alias("shift")),
        "splits",
    )

    numbered_df = join_listing(lines, splits, ["uri", "split"], "inner").select(
        "file_path", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )
    empty_files_df = (
        splits.groupBy("file_path")
        .agg(F.count("uri").alias("line_no"))
        .where("line_no = 0")
    )
    return numbered_df.unionByName(empty_files_df, allowMissingColumns=True)


def read_gzipped_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Read gzipped part files, concatenated in name order, as ``(line_no, line_text)`` rows.

    Each part is read sequentially by a single task, which numbers its lines. A lookup table with
    one row per part then offsets those numbers by the line count of the earlier parts.
    """

    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for part, batch in split_batches_by_key("part", batches):
            yield batch.append_column(
                "line_no", pa.array(counts[part] + 1 + np.arange(len(batch)))
            )
            counts[part] += len(batch)

    lines = spark.read.text(literal_path(folder)).select("_metadata.file_name", "value")
    lines = lines.select(F.xxhash64("file_name").alias("part"), "*")
    offset = F.sum("count").over(Window.orderBy("file_name")) - F.col("count")
    parts = (
        lines.groupBy("file_name", "part")
        .count()
        .select("part", offset.alias("before"))
    )
    numbered_df = lines.drop("file_name").mapInArrow(
        add_line_numbers, "part long, value string, line_no long"
    )
    numbered_df = join_listing(numbered_df, parts, ["part"], "inner")
    return numbered_df.selectExpr("before + line_no AS line_no", "value AS line_text")


def _strip_scheme(path: str) -> str:
    return re.sub(_URI_SCHEME_PATTERN, "", path)
