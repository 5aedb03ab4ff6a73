"""Spark session setup and shared storage for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from varloom.errors import InputError
from varloom.files import FileSystemClient

# Settings that only take effect when a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One run compiles several hundred classes, which the default cache would keep evicting.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Performance defaults, applied unless already set on the session. They do not affect results.
TUNING_SETTINGS = {
    # Sorted genomic Parquet expands 30x when decompressed, so file sizes underestimate the work.
    # Prefer the runtime statistics of adaptive query execution for choosing broadcast joins.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.autoBroadcastJoinThreshold": "512k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # Duplicate rows compress so well that skewed partitions are hard to detect by byte size.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    # The JVM does not JIT-compile methods above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Most groups are single variants, so the small first-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Arrow batches are already capped by row count; a lower byte limit adds a check on every row.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # One sketch per track and chromosome fits in memory, so avoid sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Block folders contain few files, so listing each in a separate task is not worth the overhead.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

MAX_CONCURRENT_STEPS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, defaulting to the spark-submit master."""
    builder = SparkSession.builder.appName("varloom")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``TUNING_SETTINGS`` that are not already set and return the same session."""
    for key in TUNING_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, TUNING_SETTINGS[key])
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder, which must be accessible to all executors.

    It may be unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="varloom-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, the default output location for jobs."""
    return f"{get_shared_folder(spark)}/varloom/{name}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, name: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a temporary table that lasts until the application ends, and read it back.

    Unlike a cache, the table survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics. ``compression`` overrides the session's Parquet codec.
    """
    return _write_temp_table(rows, name, compression)[0]


@contextmanager
def materialized(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit so long-running jobs do not leak storage."""
    temp_df, cleanup = _write_temp_table(rows, name)
    try:
        yield temp_df
    finally:
        cleanup()


@contextmanager
def concurrent_steps(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(step, *args)`` function that runs Spark actions in background threads.

    While one step waits on straggler tasks, the others keep the cluster busy. On exit, the context
    manager waits for all steps and raises the first failure.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:

        def submit(step: Callable, *args: Any) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(step), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    with concurrent_steps(spark) as submit:
        futures = [submit(step) for step in steps]
    return [future.result() for future in futures]


def _write_temp_table(
    rows: DataFrame, name: str, compression: str | None = None
) -> tuple[DataFrame, Callable[[], None]]:
    spark = rows.sparkSession
    folder = new_shared_path(spark, f"scratch/{name}")
    cleanup = FileSystemClient(spark).make_scratch_folder(folder)
    rows.write.parquet(f"{folder}/rows", compression=compression)
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows"), cleanup
