"""Streaming jobs for variant lists, handling partial, late, out-of-order and duplicate delivery."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.profiles import count_slots
from varloom.functions.values import all_not_null, fill_null, utc_day
from varloom.operators import lookups
from varloom.operators.coverage import Coverage
from varloom.operators.intervals import prune_intervals_to_site_bounds
from varloom.operators.keyed import KeyedJoin, JoinSide
from varloom.operators.names import get_annotation_tracks
from varloom.operators.variants import select_distinct_non_null, filter_latest_revisions
from varloom.schema import (
    ALLELE_CHANGE_COLUMNS,
    DEFAULT_FREQUENCY,
    LIST_FIELDS,
    VARIANT_COLUMNS,
)
from varloom.session import materialized
from varloom.sinks.outputs import Outputs
from varloom.sources.tables import Tables
from varloom.streaming.arrivals import Arrivals

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

# Annotated rows are sharded by revision ID into at most this many directories.
REVISION_SHARDS = 4096


def annotate_arrivals(
    spark: SparkSession, arrivals: Arrivals, tables_dir: str, output: str
) -> DataFrame:
    """Deduplicate incoming rows and annotate them using the stored tracks and lookup tables.

    Rows are deduplicated against the output table, so no state accumulates in memory. Each batch
    reads only the shards for the revisions it contains.
    """
    tables = Tables(spark, tables_dir)
    schema = """revision_id bigint, block_id string, chrom string, pos bigint, variant_id string,
        open_cell_types int, is_conserved boolean, af double, qtl boolean,
        am_pathogenicity double"""
    log = Outputs(spark, output).log("annotated_arrivals", schema, sharded=True)
    shard_col = F.pmod("revision_id", F.lit(REVISION_SHARDS)).alias("shard")
    key_columns = ["revision_id", "block_id", *VARIANT_COLUMNS]
    tracks = get_annotation_tracks(tables.cell_types)
    num_cell_types = len(tables.cell_types)
    variant_lookups = [
        lookups.max_frequency_lookup(tables["allele_frequencies"], "af"),
        _load_trait_linked_variant_ids(tables, Outputs(spark, output)),
        lookups.max_score_lookup(tables["missense_scores"]),
    ]

    def annotate_variants(df: DataFrame) -> DataFrame:
        coverage = Coverage.of_tracks(
            prune_intervals_to_site_bounds(tables["track_intervals"], df), tracks
        )
        return lookups.with_variant_lookups(
            JoinSide(coverage.profiles(df, key_columns), like=df), *variant_lookups
        ).select(
            *key_columns,
            count_slots(num_cell_types).alias("open_cell_types"),
            (count_slots(len(tracks)) > count_slots(num_cell_types)).alias(
                "is_conserved"
            ),
            fill_null("af", DEFAULT_FREQUENCY),
            fill_null("qtl", False),
            lookups.pathogenicity_or_default(),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        shard_ids = [
            row.shard
            for row in batch_df.select(shard_col).dropna().distinct().collect()
        ]
        new_df = select_distinct_non_null(batch_df, *key_columns).join(
            log.read(shard_ids), key_columns, "left_anti"
        )
        with materialized(new_df, "batch") as materialized_df:
            log.append(
                annotate_variants(materialized_df)
                .select("*", shard_col)
                .hint("rebalance", "shard"),
                batch_id,
            )

    arrivals.feed(arrivals.read(spark, "list_revisions"), log, process_batch)
    return log.read()


def _load_trait_linked_variant_ids(tables: Tables, outputs: Outputs) -> JoinSide:
    """Load the trait-linked variant IDs, materialized to avoid recomputing them for each batch."""
    source_tables = ("regulatory_evidence", "rsid_crosswalk")
    store = outputs.table("trait_links").refresh(
        tables.fingerprint(*source_tables),
        lambda: lookups.trait_links(*(tables[name] for name in source_tables)).rows,
    )
    return JoinSide(store.read(), "greatest")


def keep_current_lists(
    spark: SparkSession, arrivals: Arrivals, output: str
) -> DataFrame:
    """Maintain the latest variant list per block, with the time each row was first received.

    Each batch appends its own rows, and the latest revision per block is selected on read. Invalid
    rows are stored too, so a revision with no valid rows still supersedes older revisions.
    """
    schema = """block_id string, chrom string, pos bigint, variant_id string, ref_allele string,
        alt_allele string, revision_id bigint, first_received_at timestamp"""

    def deduplicate_latest_revisions(df: DataFrame) -> DataFrame:
        grouped = filter_latest_revisions(df).groupBy(
            "block_id", *LIST_FIELDS, "revision_id"
        )
        return grouped.agg(F.min("first_received_at").alias("first_received_at"))

    log = Outputs(spark, output).log(
        "list_changes", schema, combine=deduplicate_latest_revisions
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.append(
            deduplicate_latest_revisions(
                batch_df.withColumnRenamed("received_at", "first_received_at")
            ),
            batch_id,
        )

    arrivals.feed(arrivals.read(spark, "list_revisions"), log, process_batch)
    return deduplicate_latest_revisions(log.read()).where(all_not_null(*LIST_FIELDS))


def register_novel_variants(
    spark: SparkSession, arrivals: Arrivals, tables_dir: str, output: str
) -> DataFrame:
    """Record incoming variants that are absent from the original lists and need annotation.

    Each batch appends its own observations, which are aggregated per variant on read.
    """
    schema = """chrom string, pos bigint, ref_allele string, alt_allele string,
        first_revision_id bigint, last_revision_id bigint, first_written_at timestamp"""
    original_df = Tables(spark, tables_dir)["block_variants"].where(
        all_not_null(*ALLELE_CHANGE_COLUMNS)
    )
    # Length prefixes prevent key collisions when a chromosome or allele contains the separator.
    join_key = F.concat_ws(
        "_", F.length("chrom"), F.length("ref_allele"), *ALLELE_CHANGE_COLUMNS
    )
    known_variants = JoinSide(
        original_df.select(join_key.alias("change"), F.lit(True).alias("is_known")),
        "greatest",
    )

    def aggregate_by_variant(df: DataFrame) -> DataFrame:
        return df.groupBy(*ALLELE_CHANGE_COLUMNS).agg(
            F.min("first_revision_id").alias("first_revision_id"),
            F.max("last_revision_id").alias("last_revision_id"),
            F.min("first_written_at").alias("first_written_at"),
        )

    log = Outputs(spark, output).log(
        "novel_variant_sightings", schema, combine=aggregate_by_variant
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observations_df = batch_df.where(all_not_null(*ALLELE_CHANGE_COLUMNS)).select(
            *ALLELE_CHANGE_COLUMNS,
            F.col("revision_id").alias("first_revision_id"),
            F.col("revision_id").alias("last_revision_id"),
            F.col("written_at").alias("first_written_at"),
        )
        joined_df = KeyedJoin(
            "change",
            JoinSide(observations_df.withColumn("change", join_key)),
            known_variants,
        ).rows
        log.append(aggregate_by_variant(joined_df.where("is_known IS NULL")), batch_id)

    arrivals.feed(arrivals.read(spark, "list_revisions"), log, process_batch)
    return aggregate_by_variant(log.read())


def monitor_deliveries(
    spark: SparkSession, arrivals: Arrivals, output: str
) -> DataFrame:
    """Maintain counts of received, late and invalid rows per block and UTC write date.

    The streaming state holds one row per block and day.
    """
    store = Outputs(spark, output).table("delivery_activity")
    revisions_df = arrivals.read(spark, "list_revisions")
    delay_micros = F.unix_micros("received_at") - F.unix_micros("written_at")
    activity_df = revisions_df.groupBy(
        "block_id", utc_day("written_at").alias("written_day")
    ).agg(
        F.count("*").alias("received_rows"),
        F.count_if(
            delay_micros > LATE_ARRIVAL_THRESHOLD // timedelta(microseconds=1)
        ).alias("late_rows"),
        F.count_if(~all_not_null(*revisions_df.columns)).alias("broken_rows"),
        F.max("received_at").alias("last_received_at"),
        F.max("revision_id").alias("newest_revision_id"),
    )
    arrivals.feed(activity_df, store, store.write, output_mode="complete")
    return (
        store.read() if store.exists else spark.createDataFrame([], activity_df.schema)
    )
