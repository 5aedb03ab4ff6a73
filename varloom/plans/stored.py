"""Jobs that describe, compare and extract from stored annotated tables without the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.values import literal, quoted
from varloom.operators.intervals import join_covering
from varloom.operators.joins import round_up_to_parallelism
from varloom.operators.names import create_local_df
from varloom.schema import BED_FIELDS, CONSERVATION_TRACKS, DEFAULT_FREQUENCY
from varloom.sinks import layout
from varloom.sinks.outputs import Outputs
from varloom.sources.annotated_table import AnnotatedTable
from varloom.sources.tables import read_parquet, require_columns

# Range join bins are sized to roughly fit a typical region: a gene and its flanks.
REGION_BIN_BITS = 16

# Target number of values per table in each comparison task. A task holds them all in memory.
TASK_VALUES = 6_000_000

_REGION_COLUMNS = ("region_name", "region_start", "region_end")
_VARIANT_KEY_COLUMNS = ["chrom", "end_pos", "variant_id", "ref_allele", "alt_allele"]


def describe_annotated_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the type, non-null count and non-default count of each stored column."""
    stored_df = AnnotatedTable(spark, table_path).stored
    defaults = {"boolean": "false", "float": f"float({DEFAULT_FREQUENCY})"}
    predicates = [
        f"{quoted(name)} != {defaults.get(dtype, 0)}"
        for name, dtype in stored_df.dtypes
    ]
    non_null_counts, non_default_counts = stored_df.selectExpr(
        f"array({', '.join(f'count({quoted(name)})' for name in stored_df.columns)})",
        f"array({', '.join(f'count_if({predicate})' for predicate in predicates[len(BED_FIELDS) :])})",
    ).first()
    column_stats = zip(
        stored_df.dtypes, non_null_counts, [None] * len(BED_FIELDS) + non_default_counts
    )
    return create_local_df(
        spark,
        (
            (ordinal, *column, *counts)
            for ordinal, (column, *counts) in enumerate(column_stats, 1)
        ),
        "column_no int, column_name string, column_type string, "
        "stored_values bigint, informative_values bigint",
    )


def compare_annotated_tables(
    spark: SparkSession, old_path: str, new_path: str
) -> DataFrame:
    """Diff two stored tables, returning added variants, removed variants and each changed value.

    Columns are matched by name. A variant's value is the maximum across its rows, ignoring NaN and
    treating true as 1. A track missing from a table is treated as 0, other missing columns as null.
    """
    tables = [AnnotatedTable(spark, path) for path in (old_path, new_path)]
    aggregates = [_build_annotation_aggregates(table) for table in tables]
    names = list(aggregates[0] | aggregates[1])
    num_values = max(table.stored.count() for table in tables) * len(names)
    num_partitions = round_up_to_parallelism(tables[0].stored, num_values / TASK_VALUES)

    def aggregate_by_variant(
        table: AnnotatedTable, agg_exprs: dict[str, str], alias: str
    ) -> DataFrame:
        values = (
            agg_exprs.get(name, "0" if name.startswith("track:") else "NULL")
            for name in names
        )
        max_values = F.expr(
            f"array({', '.join(f'double({value})' for value in values)})"
        )
        # Most variants have one row, so map-side aggregation would only widen rows and spill.
        downcast_df = table.rows.withColumn(
            "counts", F.col("counts").cast(_infer_counts_type(table))
        )
        return (
            downcast_df.repartition(num_partitions, *_VARIANT_KEY_COLUMNS)
            .groupBy(*_VARIANT_KEY_COLUMNS)
            .agg(max_values.alias(alias))
        )

    old_df, new_df = map(aggregate_by_variant, tables, aggregates, ("old", "new"))
    changes_sql = f"""CASE
        WHEN old IS NULL OR new IS NULL THEN array(('*', double(NULL), double(NULL)))
        ELSE filter(
            transform(array({", ".join(map(literal, names))}), (name, at) ->
                named_struct('col1', name, 'col2', old[at], 'col3', new[at])),
            change -> NOT change.col2 <=> change.col3)
        END"""
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        old_df.join(new_df.hint("shuffle_hash"), _VARIANT_KEY_COLUMNS, "full")
        .where("NOT old <=> new")
        .select(
            "*",
            F.inline(F.expr(changes_sql)).alias("annotation", "old_value", "new_value"),
        )
        .select(
            *_VARIANT_KEY_COLUMNS,
            "annotation",
            change_kind.alias("change_kind"),
            "old_value",
            "new_value",
        )
    )


def extract_annotated_regions(
    spark: SparkSession, table_path: str, regions_path: str, output: str | None = None
) -> DataFrame:
    """Write each row of an annotated table once per named region that contains it.

    ``regions_path`` points to Parquet data with ``region_name``, ``chrom``, ``region_start`` and
    ``region_end``. Regions may overlap and have any length. The output keeps the table's count
    columns.
    """
    table = AnnotatedTable(spark, table_path)
    regions_df = require_columns(
        read_parquet(spark, regions_path), ["chrom", *_REGION_COLUMNS], regions_path
    )
    intervals_df = regions_df.selectExpr(
        "chrom", "region_start AS start_pos", "region_end AS end_pos", *_REGION_COLUMNS
    )
    sites_df = table.rows.selectExpr("chrom", "end_pos AS pos", "struct(*) AS row")
    extract_df = join_covering(sites_df, intervals_df, bits=REGION_BIN_BITS).select(
        *_REGION_COLUMNS, "row.*"
    )
    wide_df = layout.with_track_columns(
        extract_df, BED_FIELDS[-1], table.tracks, table.count_type
    )
    stored_df = Outputs(spark, output).table("extract").write(wide_df).read()
    extract_df = layout.with_counts_array(stored_df, BED_FIELDS[-1], len(table.tracks))
    return layout.with_cell_counts(extract_df, table.cell_types)


def _infer_counts_type(table: AnnotatedTable) -> str:
    """Return the narrowest array type that can hold all of a table's count columns."""
    count_types = {
        dtype
        for _, dtype in table.stored.dtypes[len(BED_FIELDS) :][: len(table.tracks)]
    }
    return (
        f"array<{max(count_types, key=('tinyint', 'smallint', 'int', 'bigint').index)}>"
    )


def _build_annotation_aggregates(table: AnnotatedTable) -> dict[str, str]:
    """Map each annotation name to the SQL aggregate that computes its per-variant value."""
    count_names = [f"track:{name}" for name in table.cell_types]
    count_names += map(str.lower, CONSERVATION_TRACKS)
    return {name: f"max(counts[{index}])" for index, name in enumerate(count_names)} | {
        name.lower(): f"max(nanvl(double({quoted(name)}), NULL))"
        for name in table.annotations
    }
