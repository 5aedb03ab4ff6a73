"""Tests for bundled shuffles: row integrity, partition assignment and size limits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tests.support import assert_tables_equal
from varloom.operators import bundles


def test_repartition_routes_rows_unchanged_to_target_partition(spark):
    input_df = spark.range(500).selectExpr(
        "id",
        "if(id % 7 = 0, NULL, float(id % 9)) AS `af_a.b`",
        "int(id % 3 * 2) AS task",
        "repeat('é', if(id = 5, 200000, id % 4)) AS allele",
        "array_repeat(named_struct('depth', nullif(id % 5, 0)), int(id % 3)) AS overlaps",
    )
    shuffled_df = bundles.repartition_bundled(input_df, 6).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert_tables_equal(
        shuffled_df, input_df.select("id", "`af_a.b`", "allele", "overlaps", "task")
    )
    assert bundles.repartition_bundled(input_df.where("task > 9"), 6).count() == 0


def test_bundles_are_compact_and_buffering_is_bounded():
    def generate_batches():
        for start in range(0, 4_000_000, 10_000):
            pos = np.arange(start, start + 10_000)
            yield pa.record_batch({"task": (pos % 5).astype(np.int32), "pos": pos})

    row_count = pos_sum = bundled_bytes = 0
    for bundled in bundles._bundle_batches(generate_batches()):
        assert sum(bundled["size"].to_pylist()) < 2 * bundles.BUFFER_BYTES
        bundled_bytes += bundled.nbytes
        for unbundled in bundles._unbundle(iter([bundled])):
            assert unbundled.nbytes <= bundles.BUNDLE_BYTES
            row_count = row_count + len(unbundled)
            pos_sum = pos_sum + unbundled["pos"].to_numpy().sum()
    assert (row_count, pos_sum) == (4_000_000, sum(range(4_000_000)))
    assert bundled_bytes < 3 * row_count


def test_shuffled_rows_stay_small_regardless_of_bundle_size(spark, monkeypatch):
    def measure_row_bytes(batches):
        for batch in batches:
            yield pa.record_batch({"_0": [batch.nbytes // len(batch)]})

    input_df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS incompressible", "0 AS task"
    )
    assert_tables_equal(bundles.repartition_bundled(input_df, 2), input_df.drop("task"))
    monkeypatch.setattr(bundles, "_unbundle", measure_row_bytes)
    assert bundles.repartition_bundled(input_df, 2).groupBy().max().first()[0] < 300


def test_batch_of_wide_rows_is_bundled_in_chunks():
    pos = np.arange(10_000)
    wide_data = {
        "task": (pos % 5).astype(np.int32),
        "pos": pos,
        "pack": [bytes(2_000)] * len(pos),
    }
    bundled = list(bundles._bundle_batches(iter([pa.record_batch(wide_data)])))
    assert (
        max(sum(batch["size"].to_pylist()) for batch in bundled)
        < 1.5 * bundles.BUFFER_BYTES
    )
    unbundled = pa.Table.from_batches(bundles._unbundle(iter(bundled)))
    assert unbundled.sort_by("pos") == pa.table(wide_data).drop_columns("task")
