"""File layout and discovery for raw text inputs.

A *drop* is one delivery: a folder with the layout defined below. All drops under the same folder
are read together. Their contents can also be supplied pre-ingested as the ``landed_lines`` table.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.errors import InputError
from varloom.files import FileSystemClient
from varloom.operators.names import create_local_df
from varloom.schema import CONSERVATION_TRACKS
from varloom.sinks.stores import parse_partition_value
from varloom.sources.lines import list_files_recursive, read_lines
from varloom.sources.tables import Tables, file_fingerprint, fingerprint

# Path patterns within a drop. The * wildcard matches a block id or a track name.
MANIFEST_FILE = "manifest/blocks.bed"
LIST_FILE = "lists/*/variant_list.tsv"
ADULT_FILE = "adult/*.bed"
FETAL_FILE = "fetal/*.bed"
CONSERVATION_FILE = "conservation/*.bed.gz"
ELEMENT_FILE = "elements/elements.bed"
EVIDENCE_FILE = "evidence/evidence.tsv"
SCORE_FILE = "missense/scores.tsv.gz"

REQUIRED_FILES = (
    MANIFEST_FILE,
    *(CONSERVATION_FILE.replace("*", track) for track in CONSERVATION_TRACKS),
    ELEMENT_FILE,
    EVIDENCE_FILE,
    SCORE_FILE,
)

# Cell types whose name contains this substring are read from the fetal folder.
FETAL_MARKER = "Fetal"

# Part files in a Spark output folder, which are treated as one logical file.
_PART_FILE_PATTERN = r"(^|/)part-[0-9]{5,}-[^/]*$"


def is_file(layout: str) -> Column:
    """Return a predicate that matches ``file_path`` against ``layout`` in any drop.

    The suffix check can be pushed down to the scan.
    """
    path = F.col("file_path")
    return path.endswith(layout.rpartition("*")[2]) & path.rlike(
        rf"\A{_layout_to_regex(layout)}\z"
    )


def extract_wildcard_value(layout: str) -> Column:
    """Extract the part of ``file_path`` matched by the wildcard in ``layout``."""
    return F.regexp_extract("file_path", rf"\A{_layout_to_regex(layout)}\z", 1)


def in_same_drop(layout: str, name: Column | None = None) -> Column:
    """Build the path of ``layout`` in the same drop as ``file_path``, using ``name`` for ``*``."""
    prefix, _, suffix = layout.partition("*")
    base_path = F.concat(F.substring_index("file_path", "/", 1), F.lit(f"/{prefix}"))
    return base_path if name is None else F.concat(base_path, name, F.lit(suffix))


@dataclass(frozen=True)
class TableDelivery:
    """A delivery backed by a table of pre-ingested text lines."""

    table: DataFrame

    def lines(self, *layouts: str) -> DataFrame:
        """Return all numbered lines, without filtering by ``layouts``."""
        return self.table

    def listing(self) -> DataFrame:
        """Return the distinct ``file_path`` values."""
        return self.table.select("file_path").distinct()

    def fingerprint(self, *layouts: str) -> str:
        """Return a digest that changes whenever the files matching ``layouts`` may have changed."""
        return fingerprint(self.table)

    def require(self, *layouts: str) -> None:
        """Do nothing: a landed table has no paths to mistype, and missing files yield no rows."""


@dataclass(frozen=True)
class FileDelivery:
    """A delivery of text files, plain or gzipped. ``names`` pairs each with its layout path."""

    spark: SparkSession
    names: Sequence[tuple[str, str]]

    @classmethod
    def in_drops(cls, spark: SparkSession, folder: str) -> FileDelivery:
        """Create a delivery from the drops under ``folder``, skipping top-level Parquet tables."""
        path_pairs = [
            (file, _to_layout_path(logical_path))
            for file, logical_path in _list_text_files(spark, folder).items()
            if not logical_path.partition("/")[0].endswith(".parquet")
        ]
        return cls(spark, path_pairs)

    @classmethod
    def scattered(
        cls, spark: SparkSession, files: Mapping[str, str], folders: Mapping[str, str]
    ) -> FileDelivery:
        """Create a single delivery from explicit paths for each file and folder in the layout.

        The 'lists' folder may also be the output of ``split_variants_into_blocks``.
        """
        path_pairs = [
            (file, name)
            for name, path in files.items()
            for file in list_files_recursive(spark, path)
        ]
        for kind, folder in folders.items():
            for file, logical_path in _list_text_files(spark, folder).items():
                if logical_path.startswith("block_id="):
                    path_pairs.append(
                        (
                            file,
                            LIST_FILE.replace("*", parse_partition_value(logical_path)),
                        )
                    )
                else:
                    path_pairs.append((file, f"{kind}/{logical_path}"))
        return cls(spark, [(file, f"delivery/{name}") for file, name in path_pairs])

    def lines(self, *layouts: str) -> DataFrame:
        return read_lines(self.spark, self._matching(layouts))

    def listing(self) -> DataFrame:
        return create_local_df(
            self.spark, {(name,) for _, name in self.names}, "file_path string"
        )

    def fingerprint(self, *layouts: str) -> str:
        return file_fingerprint(
            self.spark, (file for file, _ in self._matching(layouts))
        )

    def require(self, *layouts: str) -> None:
        """Raise ``InputError`` unless each of ``layouts`` matches a file in at least one drop."""
        for layout in layouts:
            if not self._matching([layout]):
                raise InputError(f"no drop has the file {layout}")

    def _matching(self, layouts: Sequence[str]) -> list[tuple[str, str]]:
        pattern = re.compile("|".join(map(_layout_to_regex, layouts)) or "(?s).*")
        return [(file, name) for file, name in self.names if pattern.fullmatch(name)]


Delivery = TableDelivery | FileDelivery


def open_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Open the ``landed_lines`` table in ``folder`` if it exists, otherwise the folder's drops."""
    if FileSystemClient(spark).exists(f"{folder}/landed_lines.parquet"):
        return TableDelivery(Tables(spark, folder)["landed_lines"])
    return FileDelivery.in_drops(spark, folder)


def _layout_to_regex(layout: str) -> str:
    return "[^/]+/" + "([^/]+)".join(map(re.escape, layout.split("*")))


def _list_text_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each file to its relative logical path, without any part file name or '.gz' suffix."""
    paths = list_files_recursive(spark, folder)
    logical_paths = {
        file: re.sub(_PART_FILE_PATTERN, "", path) for file, path in paths.items()
    }
    unique_paths = set(logical_paths.values())
    for logical_path in unique_paths:
        if f"{logical_path}.gz" in unique_paths:
            raise InputError(f"{folder}/{logical_path} exists both plain and gzipped")
    return {
        file: logical_path.removesuffix(".gz")
        for file, logical_path in logical_paths.items()
    }


def _to_layout_path(path: str) -> str:
    """Convert a logical path to its layout path, adding '.gz' where the layout expects it."""
    gzip_pattern = (
        f"{_layout_to_regex(CONSERVATION_FILE)}|{_layout_to_regex(SCORE_FILE)}"
    )
    return f"{path}.gz" if re.fullmatch(gzip_pattern, f"{path}.gz") else path
