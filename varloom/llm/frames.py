"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varloom.files import FileSystemClient, literal_path
from varloom.llm.texts import SLICE_BYTES, iter_row_slices
from varloom.session import materialize, materialized, new_shared_path

# Defaults applied while writing a staging table, unless already set on the session.
_STAGING_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and the Python worker each hold several off-heap copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(
        literal_path(FileSystemClient(spark).require(f"{directory}/{name}.parquet"))
    )


def null_to_empty(column: str) -> Column:
    return F.coalesce(column, F.lit(""))


def text_hash_key() -> Column:
    """Return a 16-byte hash of ``text`` to use as a key, so that no step relies on unique IDs."""
    return F.substring(F.unhex(F.sha2(null_to_empty("text"), 256)), 1, 16)


def row_hash(row: Column) -> Column:
    """Hash a struct via its JSON representation, since Spark cannot hash maps directly."""
    return F.xxhash64(F.to_json(row))


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` whose names are not in ``excluded``, ignoring case."""
    excluded_lower = {name.lower() for name in excluded}
    escaped_names = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in excluded_lower
    )
    return [F.col(f"`{name}`") for name in escaped_names]


def with_text_udf_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Mapping],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to batches of complete texts.

    Nulls are passed as empty strings and invalid UTF-8 bytes as U+FFFD. Only the text column is
    sent to the Python worker. Existing columns with the same names are overwritten.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        results = (
            batch_fn(texts[row_slice])
            for row_slice in iter_row_slices(texts, slice_bytes)
        )
        batches = [
            pa.RecordBatch.from_pydict(dict(result), arrow_schema) for result in results
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_batches(batches).to_struct_array()

    # Use a generator instead of a projection so that downstream filters don't re-evaluate the UDF.
    output_cols = F.inline(
        F.array(compute_columns(F.make_valid_utf8(null_to_empty(column))))
    )
    return df.select(*columns_except(df, output_schema.names), output_cols)


class StagingTables(ExitStack):
    """Intermediate tables written to shared storage so that they survive executor loss.

    Once a table is materialized, its upstream shuffle files are released immediately. A job
    therefore only needs disk space for its largest step, not for all steps combined.
    """

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` as a table that is deleted when the ``with`` block exits."""
        with step_settings(df.sparkSession):
            return self.enter_context(materialized(df, name))


def materialize_table(
    df: DataFrame, name: str, compression: str | None = None
) -> DataFrame:
    """Materialize ``df`` as a staging table that stays readable until the application ends."""
    with step_settings(df.sparkSession):
        return materialize(df, name, compression)


def materialize_bucketed_table(
    dfs: Sequence[DataFrame],
    name: str,
    bucket_cols: Sequence[str],
    num_buckets: int,
    compression: str,
) -> DataFrame:
    """Like ``materialize_table``, but write ``dfs`` sequentially into one bucketed table.

    The result can be grouped by ``bucket_cols`` without a shuffle. Spark only reads bucketing
    metadata from the catalog, so the table is registered there until it has been loaded.
    """
    spark = dfs[0].sparkSession
    table_name = f"varloom_{name}_{uuid.uuid4().hex}"
    scratch_dir = new_shared_path(spark, f"scratch/{name}")
    FileSystemClient(spark).make_scratch_folder(scratch_dir)
    path = FileSystemClient(spark).qualified(f"{scratch_dir}/rows")
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    try:
        writer = dfs[0].limit(0).write.bucketBy(num_buckets, *bucket_cols)
        writer.saveAsTable(table_name, "parquet", path=path, compression=compression)
        with step_settings(spark):
            for df in dfs:
                df.write.insertInto(table_name)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to small Arrow batches and shuffle file cleanup after each write."""
    unset_keys = [
        key for key in _STAGING_SPARK_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STAGING_SPARK_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
