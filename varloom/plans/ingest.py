"""Jobs that parse delivered text files into typed tables and quarantine malformed lines.

``source`` is a directory containing either data drops or their raw lines in ``landed_lines.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.values import fill_null
from varloom.functions.variants import block_id
from varloom.operators.names import (
    get_annotation_tracks,
    collect_distinct_names,
    create_local_df,
)
from varloom.operators.variants import as_intervals
from varloom.schema import INTERVAL_COLUMNS
from varloom.session import run_concurrently
from varloom.sinks.outputs import Outputs
from varloom.sources import deliveries, parsers
from varloom.sources.deliveries import Delivery, open_delivery

# Maps each table ingested from text to its parser and input file patterns.
_PARSERS = {
    "ld_blocks": (parsers.parse_manifest, [deliveries.MANIFEST_FILE]),
    "block_variants": (parsers.parse_variant_lists, [deliveries.LIST_FILE]),
    "track_intervals": (
        parsers.parse_tracks,
        [deliveries.ADULT_FILE, deliveries.FETAL_FILE, deliveries.CONSERVATION_FILE],
    ),
    "regulatory_elements": (parsers.parse_elements, [deliveries.ELEMENT_FILE]),
    "regulatory_evidence": (parsers.parse_evidence, [deliveries.EVIDENCE_FILE]),
    "missense_scores": (parsers.parse_scores, [deliveries.SCORE_FILE]),
}
TEXT_TABLES = tuple(_PARSERS)


def ingest(delivery: Delivery, outputs: Outputs, table: str) -> DataFrame:
    """Parse one of ``TEXT_TABLES`` into Parquet, reusing the output if its files are unchanged."""
    parse, file_patterns = _PARSERS[table]
    fingerprint = delivery.fingerprint(*file_patterns)
    store = outputs.table(f"tables/{table}")
    quarantine = outputs.quarantine(f"{table}_lines")
    if not (store.is_current(fingerprint) and quarantine.is_current(fingerprint)):
        valid_df, rejected_df = parse(delivery.lines(*file_patterns))
        run_concurrently(
            outputs.spark,
            lambda: store.write(valid_df, fingerprint),
            lambda: quarantine.write(rejected_df, fingerprint),
        )
    return store.read()


def delivered_cell_types(delivery: Delivery) -> list[str]:
    """Return the cell types derived from the adult directory names, sorted by code point."""
    return collect_distinct_names(
        parsers.get_delivered_cell_types(delivery.listing()), "track"
    )


def with_list_presence(manifest: DataFrame, delivery: Delivery) -> DataFrame:
    """Add ``block_id`` and ``has_list``, which is true if any drop has the block's variant list."""
    delivered_blocks = parsers.get_delivered_blocks(delivery.listing()).withColumn(
        "has_list", F.lit(True)
    )
    return (
        manifest.withColumn("block_id", block_id())
        .join(delivered_blocks, "block_id", "left")
        .select("block_id", *INTERVAL_COLUMNS, fill_null("has_list", False))
    )


def read_block_manifest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the distinct blocks across all manifests, with ``block_id`` and ``has_list``."""
    delivery = open_delivery(spark, source)
    delivery.require(deliveries.MANIFEST_FILE)
    return with_list_presence(
        ingest(delivery, Outputs(spark, output), "ld_blocks"), delivery
    )


def read_variant_lists(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Read all delivered variants as single-base intervals, with block ids from directory names."""
    delivery = open_delivery(spark, source)
    return as_intervals(ingest(delivery, Outputs(spark, output), "block_variants"))


def ingest_track_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load all cell-type and conservation tracks into one table, and store their column order."""
    delivery = open_delivery(spark, source)
    outputs = Outputs(spark, output)

    def write_track_names() -> None:
        indexed_tracks = enumerate(
            get_annotation_tracks(delivered_cell_types(delivery)), 1
        )
        track_names_df = create_local_df(
            spark, indexed_tracks, "track_no int, track string"
        )
        outputs.table("track_names").write(track_names_df.coalesce(1))

    return run_concurrently(
        spark, lambda: ingest(delivery, outputs, "track_intervals"), write_track_names
    )[0]


def read_element_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Read all delivered regulatory elements, preserving their raw labels."""
    return ingest(
        open_delivery(spark, source), Outputs(spark, output), "regulatory_elements"
    )


def convert_evidence(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert the evidence files to typed Parquet so that later runs can skip parsing."""
    return ingest(
        open_delivery(spark, source), Outputs(spark, output), "regulatory_evidence"
    )


def convert_missense(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert the gzipped pathogenicity files to Parquet keyed by variant id."""
    return ingest(
        open_delivery(spark, source), Outputs(spark, output), "missense_scores"
    )
