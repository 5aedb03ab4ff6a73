"""Named output stores under a job's output folder."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from varloom.session import new_shared_path
from varloom.sinks.stores import BatchLog, PartitionedStore, TableStore

COLLATED_ROW_GROUP_ROWS = 100_000

# On lines that are mostly zeros, the fastest gzip level compresses nearly as well as the default.
_TEXT_OPTIONS = {"format": "text", "zlib.compress.level": "BEST_SPEED"}


class Outputs:
    """Factory for stores under ``folder``, which defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_shared_path(spark, "output")).rstrip("/")

    def table(self, name: str) -> TableStore:
        return TableStore(self.spark, f"{self.folder}/{name}")

    def partitioned(
        self, name: str, key: str = "block_id", **options: Any
    ) -> PartitionedStore:
        return PartitionedStore(self.spark, f"{self.folder}/{name}", key, **options)

    def log(self, name: str, schema: str, **options: Any) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}", schema, **options)

    def quarantine(self, name: str) -> TableStore:
        """Return the store for an input's rejected rows or lines and their rejection reasons."""
        return self.table(f"quarantine/{name}")

    def collated(self, **options: Any) -> TableStore:
        """Return the combined store for all blocks, with small row groups for selective reads."""
        options |= {"parquet.block.row.count.limit": COLLATED_ROW_GROUP_ROWS}
        return TableStore(self.spark, f"{self.folder}/collated", **options)

    def text(self, name: str, compression: str = "none") -> TableStore:
        root = f"{self.folder}/{name}"
        return TableStore(self.spark, root, compression=compression, **_TEXT_OPTIONS)

    def text_per_block(self, name: str, compression: str = "none") -> PartitionedStore:
        root = f"{self.folder}/{name}"
        return PartitionedStore(
            self.spark, root, compression=compression, **_TEXT_OPTIONS
        )
