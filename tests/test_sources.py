"""Tests for reading raw input files, annotated BEDs, frequency files and saved results from disk."""

from __future__ import annotations

import shutil
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    get_file_mtimes,
    to_sorted_rows,
    run_jobs_concurrently,
    run_sql,
    write_text,
)
from varloom.errors import InputError
from varloom.plans import ingest
from varloom.plans.annotate import annotate_from_files
from varloom.plans.collate import collate_by_name, collate_strict
from varloom.plans.lookups import key_evidence_by_variant
from varloom.plans.overlaps import import_annotated_beds
from varloom.quality.validation import check_input_files
from varloom.sinks.outputs import Outputs
from varloom.sources import tables
from varloom.sources.lines import list_files_recursive, read_lines
from varloom.sources.lookup_files import load_population_frequencies


def parquet(path, **columns) -> str:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


def test_text_files_parse_identically_to_landed_lines(spark, awkward_dir, tmp_path):
    landed_lines = to_sorted_rows(run_sql(awkward_dir, "FROM landed_lines"))
    for path, lines in groupby(landed_lines, lambda row: row[0]):
        gzipped = path.startswith("first/adult/") and path.endswith(".bed")
        write_text(
            tmp_path / (path + ".gz" * gzipped),
            (text for _, line_no, text in lines if line_no),
        )
    for table in ("allele_frequencies", "rsid_crosswalk"):
        shutil.copy(f"{awkward_dir}/{table}.parquet", tmp_path)
    readers = [
        annotate_from_files,
        ingest.read_block_manifest,
        ingest.read_variant_lists,
        ingest.ingest_track_files,
        ingest.read_element_files,
        ingest.convert_evidence,
        ingest.convert_missense,
        check_input_files,
    ]
    futures = run_jobs_concurrently(
        spark, {job.__name__: job for job in readers}, str(tmp_path)
    )
    for job in readers:
        assert_tables_equal(
            futures[job.__name__].result().rows, run_reference_sql(job, awkward_dir)
        )


def test_rejected_lines_are_quarantined_with_file_and_reason(spark, tmp_path):
    # Synthetic input: each malformed line has a single defect.
    lines = [
        "track name=x",
        "chr1\t5\t9",
        "chr1\t5",
        "\t5\t9",
        "chr1\tn/a\t9",
        "chr1\t9\t5",
    ]
    write_text(tmp_path / "in/drop/adult/Gut.bed", lines)
    write_text(tmp_path / "in/drop/adult/Fetal_absent.bed", lines)
    outputs = Outputs(spark, tmp_path / "out")

    intervals = ingest.ingest_track_files(spark, str(tmp_path / "in"), outputs.folder)
    assert to_sorted_rows(intervals) == [("Gut", "chr1", 5, 9)]
    reasons = ["field_count", "empty_chrom", "bad_coordinate", "bad_range"]
    assert to_sorted_rows(outputs.quarantine("track_intervals_lines").read()) == [
        ("drop/adult/Gut.bed", line_no, lines[line_no - 1], reason)
        for line_no, reason in enumerate(reasons, 3)
    ]
    names = ["Fetal_absent", "Gut", "RoCC", "UCE"]
    assert to_sorted_rows(outputs.table("track_names").read()) == list(
        enumerate(names, 1)
    )


def test_reads_paths_that_spark_treats_as_hidden(spark, tmp_path):
    paths = [
        "drop/adult/Gut.bed",
        "drop/adult/_x.bed",
        "drop/adult/.y.bed.gz",
        "_drop/adult/z.bed",
    ]
    for path in paths:
        write_text(tmp_path / "in" / path, ["chr1\t5\t9"])
    intervals = ingest.ingest_track_files(spark, str(tmp_path / "in"))
    assert to_sorted_rows(intervals) == [
        (track, "chr1", 5, 9) for track in (".y", "Gut", "_x", "z")
    ]

    write_text(tmp_path / "beds/_b 1%/_a.bed", ["", "#X", "chr1\t4\t5\tv\tA\tC\t2"])
    actual = import_annotated_beds(spark, [str(tmp_path / "beds")])
    assert to_sorted_rows(actual.select("block_id", "track", "overlap_count")) == [
        ("_b 1%", "X", 2)
    ]


def test_missing_folder_or_manifest_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        ingest.read_block_manifest(spark, str(tmp_path / "nowhere"))
    write_text(tmp_path / "drop/adult/Gut.bed", [])
    with pytest.raises(InputError, match="manifest/blocks.bed"):
        ingest.read_block_manifest(spark, str(tmp_path))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    path = write_text(
        tmp_path / "a+b [1].txt", (f"{number:040}" for number in range(1, 50_001))
    )
    lines = read_lines(
        spark, [(file, "text") for file in list_files_recursive(spark, path)]
    )
    assert len([file for file in lines.inputFiles() if "/lines-" in file]) > 1
    assert lines.where("line_no = bigint(line_text)").count() == 50_000


def test_import_fails_when_field_count_does_not_match_header(spark, tmp_path):
    write_text(tmp_path / "one/a.bed", ["#X\tY", "chr1\t4\t5\tv\tA\tC\t0"])
    with pytest.raises(Exception, match="does not fit the header"):
        import_annotated_beds(spark, [str(tmp_path)]).collect()


def test_reads_frequency_files_only_for_manifest_chromosomes(spark, tmp_path):
    parquet(
        tmp_path / "p_chr1.parquet",
        variant_id=["a"],
        af_z=[0.5],
        maf_z=[0.1],
        af_a=[-1.0],
    )
    (tmp_path / "p_chr2.parquet").write_text("not Parquet")
    manifest = spark.createDataFrame([("chr1",), ("chr1",), ("chr9",)], "chrom string")
    frequencies = load_population_frequencies(manifest, f"{tmp_path}/p_")
    assert frequencies.dtypes[2:] == [("af_z", "float"), ("af_a", "float")]
    assert to_sorted_rows(frequencies) == [("chr1", "a", 0.5, -1.0)]


def test_reads_all_crosswalk_files_and_preserves_extra_columns(spark, tmp_path):
    flags = dict.fromkeys(["chip", "chromatin_accessibility", "qtl", "pwm"], [True])
    parquet(
        tmp_path / "regulatory_evidence.parquet", rsid=["rs1"], **flags, build=["x"]
    )
    for name in "ab":
        path = tmp_path / f"rsid_crosswalk.parquet/{name}.parquet"
        parquet(path, rsid=["rs1"], variant_id=[name], build=["y"])
    evidence = key_evidence_by_variant(spark, str(tmp_path))
    assert to_sorted_rows(
        evidence.select("variant_id", "build", "build_crosswalk")
    ) == [
        ("a", "x", "y"),
        ("b", "x", "y"),
    ]


@pytest.mark.parametrize("singly_described", [0, tables.SINGLY_DESCRIBED_FILES])
def test_fingerprint_changes_when_files_change(
    spark, tmp_path, monkeypatch, singly_described
):
    def get_fingerprint() -> str:
        return tables.Tables(spark, str(tmp_path)).fingerprint("cell_types")

    monkeypatch.setattr(tables, "SINGLY_DESCRIBED_FILES", singly_described)
    parquet(tmp_path / "cell_types.parquet/part.parquet", track=["a"])
    original = get_fingerprint()
    assert get_fingerprint() == original
    parquet(tmp_path / "cell_types.parquet/part.parquet", track=["a", "b"])
    assert get_fingerprint() != original


def test_collate_by_name_aligns_columns_fills_missing_and_widens_types(spark, tmp_path):
    inputs = [
        parquet(tmp_path / "1.parquet", id=["a", "a"], n=pa.array([1, 1], pa.int8())),
        parquet(
            tmp_path / "2.parquet", extra=[0.5], n=pa.array([300], pa.int16()), id=["b"]
        ),
    ]
    collated = collate_by_name(spark, inputs)
    assert collated.columns == ["id", "n", "extra"]
    assert to_sorted_rows(collated) == [("a", 1, None), ("a", 1, None), ("b", 300, 0.5)]


@pytest.mark.parametrize(
    "misfit", [{"id": ["c"]}, {"n": [3], "id": ["c"]}, {"id": ["c"], "n": [3.0]}]
)
def test_collate_strict_reports_schema_mismatch_and_preserves_output(
    spark, tmp_path, misfit
):
    inputs = [parquet(tmp_path / f"{n}.parquet", id=["a"], n=[n]) for n in (1, 2)]
    assert to_sorted_rows(collate_strict(spark, inputs, tmp_path / "out")) == [
        ("a", 1),
        ("a", 2),
    ]
    mtimes_before = get_file_mtimes(tmp_path / "out")
    inputs.append(parquet(tmp_path / "misfit.parquet", **misfit))
    with pytest.raises(InputError, match="misfit.parquet has the columns"):
        collate_strict(spark, inputs, tmp_path / "out")
    assert get_file_mtimes(tmp_path / "out") == mtimes_before
