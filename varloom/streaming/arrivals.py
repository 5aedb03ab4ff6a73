"""Streaming file source that processes incoming files in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from varloom.schema import TABLE_SCHEMAS
from varloom.sinks.stores import BatchLog, TableStore


@dataclass(frozen=True)
class Arrivals:
    """A landing directory for incoming Parquet files.

    By default, a job processes the available files and returns. Set ``every`` to a trigger
    interval, such as "5 minutes", to keep polling for new files.
    """

    folder: str
    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read incoming files as a stream, using the declared schema of ``table_name``."""
        reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(str(self.folder))

    def feed(
        self,
        stream: DataFrame,
        store: BatchLog | TableStore,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``process_batch`` with each batch and its ID, checkpointing alongside ``store``.

        The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).trigger(**trigger)
        writer = writer.option("checkpointLocation", f"{store.history}/progress")
        writer.foreachBatch(process_batch).start().awaitTermination()
