"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Callable, Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_sql_path
from varloom.operators.names import create_local_df

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the tokenizer files",
)

# Synthetic texts that exercise edge cases.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\t\r\v\f",
    "a",
    "12 34 !!",
    "  two  spaces \n\n and\ttabs \r\n",
    "naïve café ß ΟΔΟΣ. 東京 🙂 é ́x",
    "no break  space  wide \u0085next \x1cfile",
    "nul\x00byte \x00",
    "a  <|endoftext|> b<|endoftext|>, <|startoftext|>",
    "it's we'll  'd ?! ... a.b,c;d",
    "x" * 3_000,
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ter un os vé ral sti ne du"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_local_df(spark, rows, schema).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add string columns with the given names, common internal column names and a dotted name."""
    columns = {
        *columns,
        "row",
        "key",
        "start",
        "count",
        "lot",
        "path",
        "odd.name",
    } - set(df.columns)
    return df.selectExpr("*", *(f"'theirs' AS `{name}`" for name in sorted(columns)))


def stored(sf_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{sf_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(job: Callable, sf_dir: str, table_name: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against its single input table."""
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE TABLE {table_name} AS FROM '{sf_dir}/{table_name}.parquet'"
        )
        return pa.table(connection.sql(get_sql_path(job).read_text()))
