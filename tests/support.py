"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import gzip
import inspect
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from varloom.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Outcome(NamedTuple):
    rows: pa.Table
    plan: str


def parametrize_folders(*fixture_names: str) -> pytest.MarkDecorator:
    """Parametrize a test's ``folder`` fixture over the named fixtures."""
    return pytest.mark.parametrize("folder", fixture_names, indirect=True)


def run_jobs_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable], folder: str
) -> dict[str, Future[Outcome]]:
    """Run jobs concurrently, since each uses only one core on small inputs."""

    def run_job(job: Callable) -> Outcome:
        df = job(spark, folder)
        return Outcome(df.toArrow(), get_executed_plan(df))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, job) for name, job in jobs.items()}


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the context."""
    plans, original_write = [], ClassicDataFrame.write

    def capture_plan(rows: DataFrame):
        plans.append(rows._jdf.queryExecution().sparkPlan().toString())
        return original_write.fget(rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "write", property(capture_plan))
        yield plans


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named standard schema, padding short rows with nulls."""
    columns = dict(column.split() for column in TABLE_SCHEMAS[name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def write_table(folder: Path | str, name: str, rows: Iterable[Sequence]) -> None:
    pq.write_table(make_arrow_table(name, rows), Path(folder) / f"{name}.parquet")


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all standard tables, empty where no rows are given, and return their directory."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_table(folder, name, rows.get(name, []))
    return str(folder)


def write_text(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a file, gzipped if the extension is ``.gz``, and return its path."""
    data = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)
    return str(path)


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the standard tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if name in sql:
                connection.sql(f"CREATE TABLE {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def get_sql_path(job: Callable) -> Path:
    """Return the path of the reference SQL file next to the job's module."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def run_reference_sql(job: Callable, folder: Path | str) -> pa.Table:
    return run_sql(folder, get_sql_path(job).read_text(encoding="utf-8"))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _describe_schema(actual) == _describe_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_alike, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def read_output_lines(folder: Path | str) -> list[str]:
    """Read the lines of all part files, plain or gzipped, in filename order."""
    parts = sorted(Path(folder).glob("part-*"))
    data = (
        gzip.decompress(p.read_bytes()) if p.suffix == ".gz" else p.read_bytes()
        for p in parts
    )
    return b"".join(data).decode().split("\n")[:-1]


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the modification time of every file under ``folder``, keyed by path."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in files}


def _describe_schema(table: pa.Table) -> list[tuple[str, str]]:
    def describe_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, describe_type(field.type)) for field in table.schema]


def _alike(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    return tuple((0, 0) if v is None else (2, 0) if v != v else (1, v) for v in row)
