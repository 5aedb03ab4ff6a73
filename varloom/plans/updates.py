"""Jobs that merge new tracks or a new score release into a stored table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.depths import COUNTS
from varloom.functions.values import is_in
from varloom.operators.coverage import Coverage
from varloom.operators.keyed import KeyedJoin, JoinSide
from varloom.operators.lookups import max_score_lookup
from varloom.schema import VARIANT_COLUMNS
from varloom.sinks import layout
from varloom.sinks.outputs import Outputs
from varloom.sinks.stores import TableStore
from varloom.sources.tables import Tables


class OverlapTable:
    """A stored table of variants with one count column per track, in code-point order."""

    def __init__(self, store: TableStore):
        self._store = store

    @property
    def tracks(self) -> list[str]:
        return self._store.stamp or []

    def create(
        self, variants_df: DataFrame, intervals_df: DataFrame, tracks: Iterable[str]
    ) -> None:
        """Count overlaps with ``tracks`` for each distinct variant and overwrite the table."""
        tracks = sorted(set(tracks))
        self._write(
            _build_track_coverage(intervals_df, tracks).of_distinct(
                variants_df, VARIANT_COLUMNS, COUNTS
            ),
            tracks,
        )

    def merge(self, intervals_df: DataFrame, tracks: Iterable[str]) -> None:
        """Add counts for any ``tracks`` not yet in the table, without recomputing existing ones."""
        new_tracks = sorted(set(tracks).difference(self.tracks))
        if not new_tracks:
            return
        existing_df = self.read().withColumnRenamed("counts", "stored")
        count_exprs = {
            track: f"stored[{index}]" for index, track in enumerate(self.tracks)
        }
        count_exprs |= {
            track: f"counts[{index}]" for index, track in enumerate(new_tracks)
        }
        merged_counts_sql = f"array({', '.join(count_exprs[track] for track in sorted(count_exprs))}) AS counts"
        counts_df = _build_track_coverage(intervals_df, new_tracks).measure(
            existing_df, COUNTS
        )
        self._write(
            counts_df.selectExpr(*VARIANT_COLUMNS, merged_counts_sql),
            sorted(count_exprs),
        )

    def read(self) -> DataFrame:
        """Read the variants with a ``counts`` array in the same order as ``tracks``."""
        return layout.with_counts_array(
            self._store.read(), VARIANT_COLUMNS[-1], len(self.tracks)
        )

    def _write(self, df: DataFrame, tracks: list[str]) -> None:
        self._store.write(
            layout.with_track_columns(df, VARIANT_COLUMNS[-1], tracks, "int"), tracks
        )


def _build_track_coverage(intervals_df: DataFrame, tracks: list[str]) -> Coverage:
    return Coverage.of_tracks(intervals_df.where(is_in("track", tracks)), tracks)


def update_overlap_table(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Create the overlap table for all cell types, or add missing cell types if it exists."""
    tables = Tables(spark, tables_dir)
    store = Outputs(spark, output).table("overlap_table")
    if store.exists:
        OverlapTable(store).merge(tables["track_intervals"], tables.cell_types)
    else:
        variants_df = tables["block_variants"]
        intervals_df = tables["track_intervals"]
        OverlapTable(store).create(variants_df, intervals_df, tables.cell_types)
    return store.read()


def merge_score_release(
    outputs: Outputs, variants_df: DataFrame, release_df: DataFrame
) -> DataFrame:
    """Sync the stored scores with ``release_df`` and return the merge outcome per variant id.

    The table holds the maximum valid score for each id in ``variants_df``. It is rewritten only
    if the release inserts, updates or deletes a score.
    """
    store = outputs.table("variant_scores")
    variant_ids_side = JoinSide(variants_df.select("variant_id"), "distinct")
    incoming_df = KeyedJoin(
        "variant_id", max_score_lookup(release_df), variant_ids_side, how="inner"
    ).rows
    existing_df = store.read() if store.exists else incoming_df.limit(0)

    old_score = F.col("old_score")
    new_score = F.col("new_score")
    outcome = (
        F.when(old_score.isNull(), "inserted")
        .when(new_score.isNull(), "deleted")
        .when(old_score != new_score, "updated")
        .otherwise("unchanged")
    )
    joined_df = existing_df.toDF("variant_id", "old_score").join(
        incoming_df.toDF("variant_id", "new_score"), "variant_id", "full"
    )
    changes_df = (
        outputs.table("score_changes")
        .write(joined_df.withColumn("outcome", outcome))
        .read()
    )
    if not (
        store.exists and changes_df.where(F.col("outcome") != "unchanged").isEmpty()
    ):
        current_scores_df = changes_df.where(new_score.isNotNull())
        store.write(
            current_scores_df.select("variant_id", new_score.alias("am_pathogenicity"))
        )
    return changes_df


def update_stored_scores(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the ``missense_scores`` table into the stored variant scores as a new release."""
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output)
    return merge_score_release(
        outputs, tables["block_variants"], tables["missense_scores"]
    )
