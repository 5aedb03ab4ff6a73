"""End-to-end annotation pipeline, starting from typed tables or raw text files."""

from __future__ import annotations

from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.depths import OVERLAPS
from varloom.functions.values import quoted
from varloom.operators.coverage import Coverage
from varloom.operators.elements import EdgePolicy
from varloom.operators.enrichment import EnrichmentSources, enrich
from varloom.operators.intervals import prune_intervals_to_site_bounds
from varloom.operators.lookups import evidence_versions, get_population_columns
from varloom.operators.names import (
    get_annotation_tracks,
    collect_distinct_names,
    create_local_df,
)
from varloom.operators.tiling import Tiling
from varloom.operators.variants import (
    as_intervals,
    filter_by_blocks,
    filter_valid_variants,
)
from varloom.plans.ingest import (
    TEXT_TABLES,
    delivered_cell_types,
    ingest,
    with_list_presence,
)
from varloom.plans.lookups import (
    EVIDENCE_TABLES,
    stored_keyed_evidence,
    stored_keyed_scores,
)
from varloom.plans.overlaps import (
    load_listed_variants,
    get_excluded_variants,
    materialize_overlaps,
)
from varloom.plans.stamps import compute_block_checksums, combine_fingerprints
from varloom.schema import BED_FIELDS, LIST_FIELDS
from varloom.session import concurrent_steps, run_concurrently
from varloom.sinks import layout, text
from varloom.sinks.layout import Naming
from varloom.sinks.outputs import Outputs
from varloom.sinks.stores import PartitionedStore, TableStore
from varloom.sources import deliveries
from varloom.sources.deliveries import Delivery, FileDelivery, open_delivery
from varloom.sources.lookup_files import read_crosswalk, read_frequency_files
from varloom.sources.tables import Tables, digest

_OVERLAP_INPUT_TABLES = ("track_intervals",)
_ENRICHMENT_INPUT_TABLES = (
    "allele_frequencies",
    "regulatory_evidence",
    "rsid_crosswalk",
    "missense_scores",
    "regulatory_elements",
)

# Compress outputs: each variant is written four times with per-track counts, and old files are kept.
_TEXT_CODEC = "gzip"
_PARQUET_CODEC = "zstd"


def annotate_variants(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    edges: EdgePolicy = "strict",
    names: Naming = "plain",
) -> DataFrame:
    """Annotate every listed variant, write all outputs and return the collated rows.

    Rerunning with the same ``output`` rebuilds only missing, corrupt or stale outputs.
    With ``names`` set to "source", output columns use the source column names.
    """
    return AnnotationRun(
        Tables(spark, tables_dir), Outputs(spark, output), edges, names
    ).complete()


def annotate_variants_keep_edges(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Annotate variants, keeping elements at block edges so values do not depend on the blocks."""
    return annotate_variants(spark, tables_dir, output, edges="keep")


def annotate_from_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    edges: EdgePolicy = "strict",
    names: Naming = "plain",
) -> DataFrame:
    """Like ``annotate_variants``, but read the union of all data drops in ``source``.

    The ``allele_frequencies`` and ``rsid_crosswalk`` Parquet tables must also be in ``source``.
    """
    lookup_tables = Tables(spark, source)
    frequencies = lookup_tables["allele_frequencies"]
    crosswalk = lookup_tables["rsid_crosswalk"]
    delivery = open_delivery(spark, source)
    return annotate_delivery(
        delivery, frequencies, crosswalk, Outputs(spark, output), edges, names
    )


def annotate_from_paths(
    spark: SparkSession,
    *,
    manifest: str,
    lists: str,
    adult: str,
    fetal: str,
    rocc: str,
    uce: str,
    elements: str,
    evidence: str,
    scores: str,
    frequency_prefix: str,
    crosswalk: str,
    output: str,
    edges: EdgePolicy = "strict",
    names: Naming = "plain",
) -> DataFrame:
    """Like ``annotate_variants``, but read each downloaded input from its own path."""
    delivery = FileDelivery.scattered(
        spark,
        files={
            deliveries.MANIFEST_FILE: manifest,
            deliveries.CONSERVATION_FILE.replace("*", "RoCC"): rocc,
            deliveries.CONSERVATION_FILE.replace("*", "UCE"): uce,
            deliveries.ELEMENT_FILE: elements,
            deliveries.EVIDENCE_FILE: evidence,
            deliveries.SCORE_FILE: scores,
        },
        folders={"lists": lists, "adult": adult, "fetal": fetal},
    )
    crosswalk_df = read_crosswalk(spark, crosswalk)
    outputs = Outputs(spark, output)
    return annotate_delivery(
        delivery, frequency_prefix, crosswalk_df, outputs, edges, names
    )


def annotate_delivery(
    delivery: Delivery,
    frequencies: DataFrame | str,
    crosswalk: DataFrame,
    outputs: Outputs,
    edges: EdgePolicy = "strict",
    names: Naming = "plain",
) -> DataFrame:
    """Ingest and annotate a delivery, and report manifest blocks that have no variant list.

    ``frequencies`` is a DataFrame or the path prefix of per-chromosome Parquet files.
    """
    spark = outputs.spark
    delivery.require(*deliveries.REQUIRED_FILES)
    cell_types, *ingested_dfs = run_concurrently(
        spark,
        partial(delivered_cell_types, delivery),
        *(partial(ingest, delivery, outputs, table) for table in TEXT_TABLES),
    )
    parsed_tables = dict(zip(TEXT_TABLES, ingested_dfs))
    if isinstance(frequencies, str):
        chroms = collect_distinct_names(parsed_tables["ld_blocks"], "chrom")
        frequencies = read_frequency_files(spark, frequencies, chroms)
    tables = Tables(
        spark,
        cell_types=create_local_df(
            spark, [(name,) for name in cell_types], "track string"
        ),
        allele_frequencies=frequencies,
        rsid_crosswalk=crosswalk,
        **parsed_tables,
    )

    def report_missing_lists() -> None:
        blocks = with_list_presence(tables["ld_blocks"], delivery)
        fingerprint = delivery.fingerprint(
            deliveries.MANIFEST_FILE, deliveries.LIST_FILE
        )
        outputs.table("blocks_without_list").refresh(
            fingerprint, lambda: blocks.where("NOT has_list")
        )

    run = AnnotationRun(tables, outputs, edges, names)
    return run_concurrently(spark, run.complete, report_missing_lists)[0]


class AnnotationRun:
    """Incrementally updates annotation outputs to match the current inputs.

    Overlaps are computed once and kept in sparse form. They are expanded to dense per-track counts
    only in the last step before each write::

        variants --+-> overlaps --+-> annotated BED per block
                   |              +-> combined BED
        tracks ----+              +-> elements and lookups -> Parquet per block -> collated table

    If only the tracks have changed, the stored element and lookup columns are reused and only the
    overlap counts are recomputed.
    """

    def __init__(
        self,
        tables: Tables,
        outputs: Outputs,
        edges: EdgePolicy = "strict",
        names: Naming = "plain",
    ):
        self._spark = tables.spark
        self._tables = tables
        self._outputs = outputs
        self._edges, self._names = edges, names

        # Open every input up front so that a missing table or column fails before any write.
        self._tracks, list_checksums, overlap_fingerprint, enrichment_fingerprint = (
            run_concurrently(
                self._spark,
                lambda: get_annotation_tracks(tables.cell_types),
                lambda: compute_block_checksums(
                    filter_valid_variants(tables["block_variants"]), tables.blocks
                ),
                lambda: tables.fingerprint(*_OVERLAP_INPUT_TABLES),
                lambda: tables.fingerprint(*_ENRICHMENT_INPUT_TABLES),
            )
        )
        if names == "source":
            populations = get_population_columns(tables["allele_frequencies"])
            layout.require_unique_source_names(self._tracks, populations)
        self._lists = list_checksums
        self._counted_from = overlap_fingerprint
        self._enriched_from = enrichment_fingerprint
        bed_fingerprints = combine_fingerprints(
            list_checksums, self._tracks, overlap_fingerprint
        )
        block_fingerprints = self._block_stamps(self._tracks, overlap_fingerprint)
        self._counts_stamp = digest(self._tracks, bed_fingerprints)
        self._stamps = {
            "block_bed": combine_fingerprints(bed_fingerprints, _TEXT_CODEC),
            "block_parquet": block_fingerprints,
            "keyed_evidence": {"": tables.fingerprint(*EVIDENCE_TABLES)},
            "keyed_scores": {"": tables.fingerprint("missense_scores")},
            "combined_bed": {"": self._counts_stamp},
            "collated": {
                "": digest(
                    self._tracks, enrichment_fingerprint, names, block_fingerprints
                )
            },
        }
        self._stores = self._open_stores()
        self._versions = {
            kind: store.versions() for kind, store in self._stores.items()
        }
        self._found = {
            kind: {
                key: self._stores[kind].condition(fingerprint, key)
                for key, fingerprint in fingerprints.items()
            }
            for kind, fingerprints in self._stamps.items()
        }

    def complete(self) -> DataFrame:
        """Bring all outputs up to date and return the collated rows with ``cell_counts``."""
        with concurrent_steps(self._spark) as submit:
            evidence_future = submit(stored_keyed_evidence, self._tables, self._outputs)
            scores_future = submit(stored_keyed_scores, self._tables, self._outputs)
            submit(self._set_aside)
            if any(map(self._is_due, ("block_bed", "block_parquet", "combined_bed"))):
                overlaps_df, tiling = self._count()
            if self._is_due("block_bed"):
                submit(self._write_beds, overlaps_df, tiling)
            if self._is_due("combined_bed"):
                submit(self._write_combined_bed, overlaps_df, tiling)
            if self._is_due("block_parquet"):
                self._write_blocks(
                    overlaps_df,
                    tiling,
                    evidence_future.result(),
                    scores_future.result(),
                )
            collated_df = self._collate()
        last_variant_column = collated_df.columns[len(BED_FIELDS) - 1]
        df = layout.with_counts_array(
            collated_df, last_variant_column, len(self._tracks)
        )
        return layout.with_cell_counts(
            layout.with_canonical_names(df), self._tables.cell_types
        )

    def report(self) -> DataFrame:
        """Return ``(output_kind, block_id, found_as, redone)``; unpartitioned outputs use id '*'."""
        versions = {
            kind: store.versions() for kind, store in self._open_stores().items()
        }
        rows = (
            (
                kind,
                key or "*",
                status,
                versions[kind].get(key) != self._versions[kind].get(key),
            )
            for kind, initial_statuses in self._found.items()
            for key, status in initial_statuses.items()
        )
        schema = "output_kind string, block_id string, found_as string, redone boolean"
        return create_local_df(self._spark, rows, schema)

    def stored_rows(self) -> DataFrame:
        """Return stored row counts, excluding headers, as ``(output_kind, block_id, rows)``."""

        def count_rows(kind: str, store: PartitionedStore | TableStore) -> DataFrame:
            block_id = (
                F.col("block_id") if isinstance(store, PartitionedStore) else F.lit("*")
            )
            row_count = F.count("*") - int(kind.endswith("_bed"))
            grouped = store.read().groupBy(
                F.lit(kind).alias("output_kind"), block_id.alias("block_id")
            )
            return grouped.agg(row_count.alias("rows"))

        return reduce(DataFrame.union, starmap(count_rows, self._open_stores().items()))

    def _open_stores(self) -> dict[str, PartitionedStore | TableStore]:
        return {
            "block_bed": self._outputs.text_per_block("annotated_bed", _TEXT_CODEC),
            "block_parquet": self._outputs.partitioned(
                "blocks", compression=_PARQUET_CODEC
            ),
            "keyed_evidence": self._outputs.table("keyed_evidence"),
            "keyed_scores": self._outputs.table("keyed_scores"),
            "combined_bed": self._outputs.text("combined_bed", _TEXT_CODEC),
            "collated": self._outputs.collated(compression=_PARQUET_CODEC),
        }

    def _block_stamps(
        self, tracks: list[str], overlap_fingerprint: str
    ) -> dict[str, str]:
        """Return Parquet block fingerprints for the given tracks and the other current inputs."""
        count_fingerprints = combine_fingerprints(
            self._lists, tracks, overlap_fingerprint
        )
        return combine_fingerprints(
            count_fingerprints, self._enriched_from, self._edges, self._names
        )

    def _work(self, kind: str) -> dict[str, str]:
        """Return the expected fingerprints of the output partitions that need rebuilding."""
        return {
            k: v
            for k, v in self._stamps[kind].items()
            if self._found[kind][k] != "current"
        }

    def _delisted(self, kind: str) -> set[str]:
        """Return the ids of stored blocks that are no longer in the manifest."""
        return self._versions[kind].keys() - self._stamps[kind].keys()

    def _is_due(self, kind: str) -> bool:
        return (
            bool(self._work(kind) or self._delisted(kind))
            or not self._stores[kind].exists
        )

    def _known_count_type(self) -> str | None:
        """Return the stored counts' data type if it was chosen for the current lists and tracks."""
        metadata = self._stores["block_parquet"].stamp or {}
        return (
            metadata["type"] if metadata.get("counts") == self._counts_stamp else None
        )

    def _set_aside(self) -> None:
        self._outputs.quarantine("variants").refresh(
            self._tables.fingerprint("block_variants"),
            lambda: get_excluded_variants(self._tables["block_variants"]),
        )

    def _count(self) -> tuple[DataFrame, Tiling]:
        """Compute overlaps for pending blocks, or for all blocks if an output needs them all."""
        blocks = self._tables.blocks
        intervals = self._tables["track_intervals"]
        if self._known_count_type() and not self._is_due("combined_bed"):
            blocks = {*self._work("block_bed"), *self._work("block_parquet")}
            intervals = prune_intervals_to_site_bounds(
                intervals, load_listed_variants(self._tables, blocks)
            )
        coverage = Coverage.of_tracks(intervals, self._tracks)
        variants = load_listed_variants(self._tables, blocks)
        return materialize_overlaps(variants, blocks, coverage, in_bundles=True)

    def _write_beds(self, overlaps_df: DataFrame, tiling: Tiling) -> None:
        pending_blocks = self._work("block_bed")
        lines = text.BlockTexts(
            filter_by_blocks(overlaps_df, pending_blocks), pending_blocks, tiling
        ).annotated_beds(self._tracks)
        self._stores["block_bed"].replace(
            lines, pending_blocks, dropping=self._delisted("block_bed")
        )

    def _write_combined_bed(self, overlaps_df: DataFrame, tiling: Tiling) -> None:
        lines = text.CombinedBed(overlaps_df, tiling).of_overlaps(self._tracks)
        self._stores["combined_bed"].write(lines, self._counts_stamp)

    def _write_blocks(
        self,
        overlaps_df: DataFrame,
        tiling: Tiling,
        evidence: DataFrame,
        scores: DataFrame,
    ) -> None:
        store = self._stores["block_parquet"]
        pending_blocks = self._work("block_parquet")
        count_type = self._known_count_type() or layout.count_type(overlaps_df)
        if (store.stamp or {}).get("type") != count_type:
            # Rewrite all blocks: reading mixed integer widths together could overflow large counts.
            pending_blocks = self._stamps["block_parquet"]
        if self._only_tracks_changed():
            df = as_intervals(self._recounted())
        else:
            df = as_intervals(
                self._enriched(
                    filter_by_blocks(overlaps_df, pending_blocks),
                    tiling,
                    evidence,
                    scores,
                )
            )
        if self._names == "source":
            df = layout.with_source_names(df)
        df = layout.with_dense_counts(df, self._tracks)
        last_variant_column = df.drop("block_id").columns[len(BED_FIELDS) - 1]
        wide_df = layout.with_track_columns(
            df, last_variant_column, self._tracks, count_type
        )
        metadata = {"counts": self._counts_stamp, "type": count_type}
        metadata |= {"tracks": self._tracks, "counted_from": self._counted_from}
        store.replace(
            wide_df, pending_blocks, metadata, dropping=self._delisted("block_parquet")
        )

    def _enriched(
        self,
        overlaps_df: DataFrame,
        tiling: Tiling,
        evidence: DataFrame,
        scores: DataFrame,
    ) -> DataFrame:
        """Join regulatory elements and lookups onto ``overlaps_df`` and sort the result."""
        sources = EnrichmentSources(
            frequencies=self._tables["allele_frequencies"],
            evidence=evidence_versions(evidence),
            keyed_scores=scores,
            elements=self._tables["regulatory_elements"],
        )
        enriched_df, tiling = enrich(overlaps_df, sources, self._edges, tiling)
        return tiling.in_order(tiling.in_bundles().distribute(enriched_df))

    def _only_tracks_changed(self) -> bool:
        """Return whether all stored blocks are stale solely because the tracks changed."""
        store = self._stores["block_parquet"]
        previous_inputs = [
            (store.stamp or {}).get(key) for key in ("tracks", "counted_from")
        ]
        if None in previous_inputs or previous_inputs == [
            self._tracks,
            self._counted_from,
        ]:
            return False
        fingerprints = self._block_stamps(*previous_inputs)
        return all(
            store.condition(fingerprint, block) == "current"
            for block, fingerprint in fingerprints.items()
        )

    def _recounted(self) -> DataFrame:
        """Return the stored rows, sorted, with their counts replaced by recomputed ``overlaps``."""
        store = self._stores["block_parquet"]
        stored_df = store.read(self._tables.blocks)
        columns = [quoted(name) for name in stored_df.drop("block_id").columns]
        enrichment_struct = F.struct(
            *columns[len(BED_FIELDS) + len(store.stamp["tracks"]) :]
        )
        df = stored_df.select(
            "block_id", *columns[: len(BED_FIELDS)], enrichment_struct
        )
        df = df.toDF("block_id", *BED_FIELDS, "looked_up").withColumnRenamed(
            "end_pos", "pos"
        )
        tiling = Tiling(df, "block_id")
        coverage = self._tables.coverage(self._tracks)
        overlaps_df = coverage.measure(
            df.drop("start_pos"), OVERLAPS, tiling.in_bundles()
        )
        return tiling.in_order(overlaps_df).select(
            "block_id", *LIST_FIELDS, "overlaps", "looked_up.*"
        )

    def _collate(self) -> DataFrame:
        block_store = self._stores["block_parquet"]
        fingerprint = self._stamps["collated"][""]
        collated_store = self._stores["collated"].refresh(
            fingerprint, lambda: block_store.read().drop("block_id")
        )
        return collated_store.read()
