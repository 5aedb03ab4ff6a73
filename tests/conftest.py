"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables
from varloom.functions import batches
from varloom.operators import joins, keyed, packs, tiling
from varloom.session import build_session

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        # Jobs on tiny inputs finish before the optimising JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Small Arrow batches make every task cross many batch boundaries.
        ARROW_BATCH_SIZE_KEY: "61",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def largest_dir(spark, data_dir):
    """Temporarily restore the default Arrow batch size and yield a directory of multi-batch tables."""
    test_batch_size = spark.conf.get(ARROW_BATCH_SIZE_KEY)
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)
    yield str(data_dir / "sf0.1")
    spark.conf.set(ARROW_BATCH_SIZE_KEY, test_batch_size)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(request) -> str:
    """Resolve an input directory fixture by name, for use with indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that a few hundred rows trigger sampling, tiling and flattening."""
    monkeypatch.setattr(batches, "RUN_BYTES", 1_000)
    monkeypatch.setattr(joins, "TILE_ROWS", 2)
    monkeypatch.setattr(joins, "TASK_TILES", 1_000)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    monkeypatch.setattr(keyed, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(keyed, "CROWDED_ROWS", 3)
    monkeypatch.setattr(packs, "GATHERED_INTERVALS", 100)
    monkeypatch.setattr(packs, "PACK_INTERVALS", 3)
    monkeypatch.setattr(packs, "PILE_INTERVALS", 4)
    monkeypatch.setattr(tiling, "TASK_ROWS", 60)
    monkeypatch.setattr(tiling, "CROWDED_ROWS", 20)
