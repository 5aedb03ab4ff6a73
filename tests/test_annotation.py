"""End-to-end tests for the annotation pipeline: results, output files and rerun behavior."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import worked_example
from tests.support import (
    assert_tables_equal,
    get_file_mtimes,
    get_executed_plan,
    to_sorted_rows,
    read_output_lines,
    write_table,
    write_tables,
    write_text,
    written_plans,
)
from tests.worked_example import TABLES, list_row
from varloom.errors import InputError
from varloom.plans.annotate import (
    annotate_from_paths,
    annotate_variants,
    annotate_variants_keep_edges,
)
from varloom.plans.enrich import enrich_annotated_beds, enrich_blocks
from varloom.plans.overlaps import count_track_overlaps, export_combined_bed
from varloom.plans.stored import (
    compare_annotated_tables,
    describe_annotated_table,
    extract_annotated_regions,
)
from varloom.schema import (
    BED_FIELDS,
    ELEMENT_LABELS,
    EVIDENCE_FLAGS,
    EVIDENCE_KINDS,
    FREQUENCY_COLUMNS,
    LABEL_FLAGS,
)
from varloom.sinks.layout import with_source_names
from varloom.sinks.outputs import COLLATED_ROW_GROUP_ROWS, Outputs
from varloom.sources.tables import Tables

HEADER = "#\t\t\t\t\t\tB_cell\tRoCC\tUCE"


def to_compact_rows(annotated_df) -> list[tuple]:
    """Collect sorted rows in the format of ``worked_example.ANNOTATED``."""
    rows = annotated_df.toDF(*map(str.lower, annotated_df.columns)).collect()
    return sorted(
        (
            row.variant_id,
            [*row.cell_counts, row.rocc, row.uce],
            round(row.af_afr, 10),
            round(row.af_eur, 10),
            row.am_pathogenicity,
            [flag for flag in (*EVIDENCE_FLAGS, *LABEL_FLAGS) if row[flag]],
        )
        for row in rows
    )


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Annotate the worked example plus two invalid rows; return (input dir, outputs, result)."""
    root = tmp_path_factory.mktemp("example")
    invalid_rows = [list_row("chr1_0_A_C"), ("chr1_0_1000", "chr1", 5, None, "A", "C")]
    tables = TABLES | {"block_variants": TABLES["block_variants"] + invalid_rows}
    input_dir = write_tables(root / "tables", **tables)
    outputs = Outputs(spark, root / "out")
    return input_dir, outputs, annotate_variants(spark, input_dir, outputs.folder)


def test_worked_example_returns_expected_rows(finished):
    assert to_compact_rows(finished[2]) == worked_example.ANNOTATED


def test_writes_per_block_parquet_with_int8_counts(finished):
    block = pq.read_table(finished[1].partitioned("blocks").folders()["chr1_0_1000"])
    annotations = [
        *FREQUENCY_COLUMNS,
        *EVIDENCE_FLAGS,
        "am_pathogenicity",
        *LABEL_FLAGS,
    ]
    assert block.column_names == [*BED_FIELDS, "B_cell", "RoCC", "UCE", *annotations]
    assert block.schema.field("B_cell").type == pa.int8()
    assert block["start_pos"].to_pylist() == [
        99,
        109,
        109,
        199,
        199,
        299,
        399,
        399,
        499,
    ]


def test_renames_columns_to_source_names(finished):
    columns = with_source_names(finished[1].collated().read()).columns
    assert columns[:7] == [
        "chrom",
        "start",
        "end",
        "variant_id",
        "ref",
        "alt",
        "B_cell",
    ]
    assert columns[-13:] == [
        *EVIDENCE_KINDS,
        "am_pathogenicity",
        *sorted(ELEMENT_LABELS),
    ]


def test_writes_per_block_and_combined_bed_files(finished):
    bed_dirs = finished[1].text_per_block("annotated_bed").folders()
    assert read_output_lines(bed_dirs["chr2_0_1000"]) == [
        HEADER,
        "chr2\t49\t50\tchr2_50_G_A\tG\tA\t0\t0\t0",
    ]
    assert read_output_lines(bed_dirs["chr3_0_1000"]) == [HEADER]

    combined_dir = Path(finished[1].text("combined_bed").folder)
    bodies = (
        read_output_lines(bed_dirs[f"{chrom}_0_1000"])[1:]
        for chrom in ("chr1", "chr10", "chr2")
    )
    assert read_output_lines(combined_dir) == [
        HEADER,
        *(line for body in bodies for line in body),
    ]
    assert {part.suffix for part in combined_dir.glob("part-*")} == {".gz"}


def test_outputs_with_per_track_counts_are_compressed(finished):
    output_dir = Path(finished[1].folder)
    assert {part.suffix for part in output_dir.glob("annotated_bed/*/part-*")} == {
        ".gz"
    }
    for part in (
        *output_dir.glob("blocks/*/part-*"),
        *output_dir.glob("collated/part-*"),
    ):
        assert pq.read_metadata(part).row_group(0).column(0).compression == "ZSTD"


def test_writes_lookup_tables_and_quarantines_invalid_rows(finished):
    outputs = finished[1]
    assert outputs.table("keyed_evidence").read().count() == 4
    assert outputs.table("keyed_scores").read().count() == 3
    reasons = [row.reason for row in outputs.quarantine("variants").read().collect()]
    assert sorted(reasons) == ["bad_position", "missing_field"]


def test_rerun_with_unchanged_inputs_writes_nothing(spark, finished):
    input_dir, outputs, _ = finished
    mtimes_before = get_file_mtimes(outputs.folder)
    assert (
        to_compact_rows(annotate_variants(spark, input_dir, outputs.folder))
        == worked_example.ANNOTATED
    )
    assert get_file_mtimes(outputs.folder) == mtimes_before


def test_enriched_annotated_beds_match_stored_blocks(spark, finished):
    input_dir, outputs, _ = finished
    bed_dirs = outputs.text_per_block("annotated_bed").folders().values()
    stored_df = outputs.partitioned("blocks").read()
    assert_tables_equal(enrich_annotated_beds(spark, input_dir, bed_dirs), stored_df)


def test_keep_edges_includes_elements_at_block_boundaries(spark, finished):
    df = enrich_blocks(spark, finished[0], edges="keep").where(
        "pls OR dels AND end_pos = 500"
    )
    expected_ids = {"chr1_100_A_G", "chr1_110_C_T", "chr1_500_A_C", "chr2_50_G_A"}
    assert {row.variant_id for row in df.collect()} == expected_ids


def test_describe_compare_and_extract_on_stored_tables(spark, finished, tmp_path):
    overrides = {
        "cell_types": [("B_cell",), ("ca_tf",)],
        "track_intervals": [*TABLES["track_intervals"], ("ca_tf", "chr1", 299, 300)],
        "block_variants": [*TABLES["block_variants"][:-1], list_row("chr10_71_T_G")],
        "missense_scores": TABLES["missense_scores"][1:],
    }
    input_dir = write_tables(tmp_path / "tables", **TABLES | overrides)
    new_path = f"{tmp_path}/out/collated"
    annotate_variants(spark, input_dir, f"{tmp_path}/out", names="source")

    column_stats = {
        row[1]: row for row in to_sorted_rows(describe_annotated_table(spark, new_path))
    }
    assert column_stats["start"] == (2, "start", "bigint", 11, None)
    assert column_stats["ca_tf"] == (8, "ca_tf", "tinyint", 11, 1)
    assert column_stats["af_eur"] == (14, "af_eur", "float", 11, 4)
    assert column_stats["CA-CTCF"] == (22, "CA-CTCF", "boolean", 11, 1)

    diff_df = compare_annotated_tables(spark, finished[1].collated().folder, new_path)
    assert to_sorted_rows(
        diff_df.drop("chrom", "end_pos", "ref_allele", "alt_allele")
    ) == [
        ("chr10_70_T_G", "*", "removed", None, None),
        ("chr10_71_T_G", "*", "added", None, None),
        ("chr1_110_C_T", "am_pathogenicity", "changed", 0.75, 0.5),
        ("chr1_300_GTT_G", "track:ca_tf", "changed", 0.0, 1.0),
    ]

    regions = {"region_name": ["a", "b", "c"], "chrom": ["chr1", "chr1", "chr3"]}
    regions |= {"region_start": [100, 399, 0], "region_end": [110, 2**40, 999]}
    pq.write_table(pa.table(regions), tmp_path / "regions.parquet")
    extracted_df = extract_annotated_regions(
        spark, new_path, f"{tmp_path}/regions.parquet"
    )
    assert to_sorted_rows(
        extracted_df.select("region_name", "end_pos", "cell_counts", "rocc")
    ) == [
        ("a", 110, [0, 0], 1),
        ("b", 400, [0, 0], 1),
        ("b", 400, [0, 0], 1),
        ("b", 500, [0, 0], 1),
    ]


def test_comparison_sizes_partitions_by_value_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("varloom.plans.stored.TASK_VALUES", 900)
    variant_exprs = ["'chr1'", "id", "id + 1", "'v'", "'A'", "'C'"]
    for name, count in (("old", 300), ("new", 556)):
        df = spark.range(3_000).selectExpr(*variant_exprs, "1Y", f"{count}S", "0Y")
        df.toDF(*BED_FIELDS, "B_cell", "RoCC", "UCE").write.parquet(
            f"{tmp_path}/{name}"
        )
    diff_df = compare_annotated_tables(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    changes_df = diff_df.select("end_pos", "annotation", "old_value", "new_value")
    assert to_sorted_rows(changes_df) == [
        (pos, "rocc", 300.0, 556.0) for pos in range(1, 3_001)
    ]
    partition_sizes_df = (
        diff_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 400


def test_source_name_collision_raises_input_error(spark, tmp_path):
    input_dir = write_tables(tmp_path, **TABLES | {"cell_types": [("ca-tf",)]})
    with pytest.raises(InputError, match="name of another column: ca-tf"):
        annotate_variants(spark, input_dir, names="source")


def test_population_column_is_null_for_chromosomes_missing_it(
    spark, finished, tmp_path
):
    chr1_data = {
        "variant_id": ["chr1_100_A_G"],
        "af_x": [0.5],
        "af_y": pa.array([None], pa.float64()),
    }
    chr2_data = {"af_x": pa.array([0.25], pa.float32()), "variant_id": ["chr2_50_G_A"]}
    pq.write_table(pa.table(chr1_data), tmp_path / "p_chr1.parquet")
    pq.write_table(pa.table(chr2_data), tmp_path / "p_chr2.parquet")
    df = enrich_blocks(spark, finished[0], frequency_prefix=f"{tmp_path}/p_")
    default_af = pytest.approx(1e-7)
    assert to_sorted_rows(
        df.where("end_pos IN (50, 100, 500)").select("end_pos", "af_x", "af_y")
    ) == [
        (50, 0.25, None),
        (100, 0.5, default_af),
        (500, default_af, default_af),
    ]
    with pytest.raises(InputError, match="no file is named like .*/pchr1.parquet"):
        enrich_blocks(spark, finished[0], frequency_prefix=f"{tmp_path}/p")


def test_missing_table_or_column_fails_before_any_write(spark, tmp_path):
    for name in TABLES.keys() - {"rsid_crosswalk"}:
        write_table(tmp_path, name, TABLES[name])
    with pytest.raises(InputError, match="rsid_crosswalk.parquet does not exist"):
        annotate_variants(spark, str(tmp_path), str(tmp_path / "out"))
    pq.write_table(pa.table({"rsid": ["rs1"]}), tmp_path / "rsid_crosswalk.parquet")
    with pytest.raises(InputError, match="lacks the columns: variant_id"):
        annotate_variants(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_annotating_raw_files_matches_worked_example(spark, tmp_path):
    def write_tsv(name: str, *rows) -> str:
        lines = (
            "\t".join("" if value is None else str(value) for value in row)
            for row in rows
        )
        return write_text(tmp_path / name, lines)

    def get_track_intervals(name: str) -> list[tuple]:
        return [row[1:] for row in TABLES["track_intervals"] if row[0] == name]

    for block_id in ("chr1_0_1000", "chr2_0_1000", "chr10_0_1000"):
        rows = (row[1:] for row in TABLES["block_variants"] if row[0] == block_id)
        write_tsv(f"my lists/{block_id}/variant_list.tsv", ["any", "header"], *rows)
    for chrom in ("chr1", "chr2"):
        rows = [
            {
                "variant_id": row[0],
                "AC": row[2],
                "AF_AFR": row[5],
                "AF_EUR": row[8],
                "REF": "N",
            }
            for row in TABLES["allele_frequencies"]
            if row[1] == chrom
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"panel_{chrom}.parquet")
    write_tsv("sites/notes.txt", ["not a table"])
    rsids, variant_ids = zip(*TABLES["rsid_crosswalk"])
    pq.write_table(
        pa.table({"RSID": rsids, "ID": variant_ids}), tmp_path / "sites/all.parquet"
    )
    write_tsv("peaks/B_cell.bed", *get_track_intervals("B_cell"))
    scores = [(*row[:4], row[6]) for row in TABLES["missense_scores"]]

    annotated_df = annotate_from_paths(
        spark,
        manifest=write_tsv("blocks.tsv", ["chr", "start", "end"], *TABLES["ld_blocks"]),
        lists=str(tmp_path / "my lists"),
        adult=str(tmp_path / "peaks"),
        fetal=str(tmp_path / "peaks"),
        rocc=write_tsv("constrained.bed.gz", *get_track_intervals("RoCC")),
        uce=write_tsv("ultraconserved.bed", *get_track_intervals("UCE")),
        elements=write_tsv("elements.bed", *TABLES["regulatory_elements"]),
        evidence=write_tsv(
            "evidence.tsv",
            ["rsid", "ChIP", "Chromatin_accessibility", "QTL", "PWM"],
            *TABLES["regulatory_evidence"],
        ),
        scores=write_tsv(
            "scores.tsv.gz",
            *"###",
            ["#CHROM", "POS", "REF", "ALT", "am_pathogenicity"],
            *scores,
        ),
        frequency_prefix=str(tmp_path / "panel_"),
        crosswalk=str(tmp_path / "sites"),
        output=str(tmp_path / "out"),
    )
    assert to_compact_rows(annotated_df) == worked_example.ANNOTATED
    blocks_without_list_df = (
        Outputs(spark, tmp_path / "out").table("blocks_without_list").read()
    )
    assert [row.block_id for row in blocks_without_list_df.collect()] == ["chr3_0_1000"]


def test_blocks_are_sorted_and_single_block_run_matches_full_run(
    spark, awkward_dir, tmp_path
):
    outputs = Outputs(spark, tmp_path)
    block_id = "chr1_0_2048"
    expected = enrich_blocks(spark, awkward_dir, outputs.folder).where(
        f"block_id = '{block_id}'"
    )
    expected = expected.toArrow()
    old_versions = outputs.partitioned("blocks").versions()
    for partition_dir in outputs.partitioned("blocks").folders().values():
        parts = sorted(Path(partition_dir).glob("part-*"))
        starts = [
            start
            for part in parts
            for start in pq.read_table(part)["start_pos"].to_pylist()
        ]
        assert starts == sorted(starts)

    assert_tables_equal(
        enrich_blocks(spark, awkward_dir, outputs.folder, [block_id]), expected
    )
    new_versions = outputs.partitioned("blocks").versions()
    assert [
        name for name in old_versions if new_versions[name] != old_versions[name]
    ] == [block_id]
    with pytest.raises(InputError, match="chrX_0_9"):
        enrich_blocks(spark, awkward_dir, outputs.folder, ["chrX_0_9"])


@pytest.mark.parametrize("job", [count_track_overlaps, annotate_variants])
def test_overlaps_are_computed_once_for_all_outputs(spark, finished, job):
    with written_plans() as plans:
        plans.append(get_executed_plan(job(spark, finished[0])))
    overlap_nodes = re.findall(r"MapInArrow .*overlaps#", "".join(plans))
    assert len(overlap_nodes) == 1


def test_collated_row_group_size_is_capped(spark, tmp_path):
    df = spark.range(0, 2 * COLLATED_ROW_GROUP_ROWS + 1, numPartitions=1)
    (part,) = Path(Outputs(spark, tmp_path).collated().write(df).folder).glob("part-*")
    footer = pq.read_metadata(part)
    sizes = [footer.row_group(group).num_rows for group in range(footer.num_row_groups)]
    assert sizes == [100_000, 100_000, 1]
