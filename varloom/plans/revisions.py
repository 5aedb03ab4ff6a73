"""Jobs that process revised variant lists. A revision fully replaces its block's list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.values import all_not_null
from varloom.operators.joins import join_listing
from varloom.operators.names import create_local_df
from varloom.operators.variants import (
    filter_by_blocks,
    get_latest_revision_ids,
    filter_valid_variants,
)
from varloom.plans.overlaps import load_listed_variants
from varloom.plans.recovery import with_overlap_totals
from varloom.plans.stamps import compute_block_checksums
from varloom.schema import LIST_FIELDS
from varloom.session import materialize
from varloom.sinks.outputs import Outputs
from varloom.sinks.stores import PartitionedStore
from varloom.sources.tables import Tables


def diff_revised_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return variants added or removed between each block's original list and latest revision."""
    tables = Tables(spark, tables_dir)
    latest_ids_df = get_latest_revision_ids(tables["list_revisions"])
    columns = ["block_id", *LIST_FIELDS, "revision_id"]
    original_df = join_listing(
        tables["block_variants"], latest_ids_df, ["block_id"], "inner"
    )
    revised_df = join_listing(
        tables["list_revisions"], latest_ids_df, ["block_id", "revision_id"], "inner"
    )
    return (
        original_df.select(*columns, F.lit(False).alias("revised"))
        .union(revised_df.select(*columns, F.lit(True)))
        .where(all_not_null(*LIST_FIELDS))
        .groupBy(*columns)
        .agg(
            F.bool_and("revised").alias("added"),
            F.bool_and(~F.col("revised")).alias("removed"),
        )
        .where(F.col("added") | F.col("removed"))
        .select(
            *columns,
            F.when(F.col("added"), "added").otherwise("removed").alias("change_kind"),
        )
    )


def rebuild_revised_blocks(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Update each block's stored overlap totals to match its latest variant list.

    Blocks missing from the store are first built from their original lists. Then only the revised
    blocks are overwritten.
    """
    tables = Tables(spark, tables_dir)
    store = Outputs(spark, output).partitioned("current_totals")
    store_original_lists(store, tables)
    apply_revisions(store, tables, tables["list_revisions"])
    return store.read(tables.blocks)


def store_original_lists(store: PartitionedStore, tables: Tables) -> None:
    """Backfill manifest blocks missing from the store, using their original variant lists."""
    stored_fingerprints = store.stamps()
    missing_blocks = [
        block for block in tables.blocks if block not in stored_fingerprints
    ]
    if missing_blocks or not store.exists:
        variants = load_listed_variants(tables, missing_blocks).select(
            "block_id", F.lit(None).cast("bigint").alias("revision_id"), *LIST_FIELDS
        )
        totals = with_overlap_totals(
            variants, tables, nearby_only=bool(stored_fingerprints)
        )
        store.replace(totals, dict.fromkeys(missing_blocks))


def apply_revisions(
    store: PartitionedStore, tables: Tables, revisions: DataFrame
) -> None:
    """Overwrite blocks that have a newer revision or late-arriving rows for the stored revision."""
    stored_fingerprints = store.stamps()
    latest_ids = {
        block: revision_id
        for block, revision_id in get_latest_revision_ids(
            filter_by_blocks(revisions, tables.blocks)
        ).collect()
        if not stored_fingerprints.get(block)
        or stored_fingerprints[block]["revision_id"] <= revision_id
    }
    latest_ids_df = create_local_df(
        tables.spark, latest_ids.items(), "block_id string, revision_id bigint"
    )
    latest_ids_df = F.broadcast(latest_ids_df)
    revised_df = filter_valid_variants(
        revisions.join(latest_ids_df, ["block_id", "revision_id"])
    ).distinct()
    revised_df = materialize(revised_df, "revised-lists")
    pending_blocks = store.outdated(
        {
            block: {"revision_id": latest_ids[block], "checksum": checksum}
            for block, checksum in compute_block_checksums(
                revised_df, latest_ids
            ).items()
        }
    )
    if pending_blocks:
        variants = filter_by_blocks(revised_df, pending_blocks).join(
            latest_ids_df, "block_id"
        )
        variants = variants.select("block_id", "revision_id", *LIST_FIELDS)
        store.replace(
            with_overlap_totals(variants, tables, nearby_only=True), pending_blocks
        )
