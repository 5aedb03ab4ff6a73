"""Tests that streaming batch log compaction never drops or duplicates rows, even if interrupted."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_rows
from varloom.files import FileSystemClient
from varloom.sinks import stores
from varloom.sinks.stores import BatchLog

SCHEMA = "key bigint, amount bigint"


@pytest.fixture(autouse=True)
def merge_in_pairs(monkeypatch):
    monkeypatch.setattr(stores, "MERGED_BATCHES", 2)


def batch(spark, batch_id: int):
    """Build a micro-batch with keys 0 and 1, each in its own shard.

    The amount is a power of two, so no combination of other batches sums to it.
    """
    return spark.range(0, 2, 1, 1).selectExpr(
        "id AS key", f"{2**batch_id}L AS amount", "id AS shard"
    )


def totals(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_compacts_batch_directories_in_tiers(spark, tmp_path):
    log = BatchLog(spark, tmp_path / "log", SCHEMA, combine=totals)
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6):
        log.append(batch(spark, batch_id), batch_id)
    assert FileSystemClient(spark).names(log.root) == ["batch=3", "batch=5", "batch=6"]
    assert to_sorted_rows(log.read().where("key = 1")) == [(1, 15), (1, 48), (1, 64)]
    assert spark.read.parquet(log.root).count() == 6
    assert [path.rpartition("/")[2] for path in log.superseded()] == ["2", "4", "6"]


@pytest.mark.parametrize(
    ("sharded", "failing_move"),
    [(False, 2), (False, 3), (True, 1), (True, 4), (True, 7)],
)
def test_restart_completes_interrupted_compaction(
    spark, tmp_path, monkeypatch, sharded, failing_move
):
    original_move = FileSystemClient.move
    move_counter = count()

    def move_or_fail(fs, source, target):
        if next(move_counter) == failing_move:
            raise RuntimeError("stopped on purpose")
        original_move(fs, source, target)

    log = BatchLog(spark, tmp_path / "log", SCHEMA, sharded)
    for batch_id in range(2):
        log.append(batch(spark, batch_id), batch_id)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(FileSystemClient, "move", move_or_fail)
        log.append(batch(spark, 2), 2)

    log = BatchLog(spark, tmp_path / "log", SCHEMA, sharded)
    assert to_sorted_rows(log.read().where("amount < 4")) == [
        (0, 1),
        (0, 2),
        (1, 1),
        (1, 2),
    ]
    log.append(batch(spark, 2), 2)
    assert to_sorted_rows(totals(log.read())) == [(0, 7), (1, 7)]
    assert {path.name for path in tmp_path.glob("log/**/batch=*")} == {
        "batch=1",
        "batch=2",
    }
