"""Tests for failure recovery and incremental updates of stored results."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pytest

from tests.support import (
    assert_tables_equal,
    get_file_mtimes,
    to_sorted_rows,
    read_output_lines,
    write_table,
    write_tables,
    write_text,
)
from tests.worked_example import TABLES, list_row
from varloom.errors import InputError
from varloom.files import FileSystemClient
from varloom.operators.names import (
    MAX_NAMES,
    create_local_df,
    resolve_track_column_names,
)
from varloom.plans.recovery import count_blocks_resumably, run_blocks_keep_going
from varloom.plans.revisions import diff_revised_lists, rebuild_revised_blocks
from varloom.plans.splitting import split_variants_into_blocks
from varloom.plans.updates import update_overlap_table, update_stored_scores
from varloom.quality.validation import validate_intervals, validate_variant_lists
from varloom.session import materialized, get_shared_folder, apply_tuning_defaults
from varloom.sinks.outputs import Outputs
from varloom.sinks.stores import PartitionedStore


@pytest.fixture
def tables(tmp_path) -> str:
    return write_tables(tmp_path / "tables", **TABLES)


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, tmp_path / "out")


def test_overwrites_individual_partitions_with_arbitrary_names(spark, outputs):
    def make_df(*rows):
        return create_local_df(spark, rows, "block_id string, n int")

    names = ["", "007", "a b/c%=*", "kept", "{x}[y]", "β"]
    store = outputs.partitioned("store").write(make_df(*((name, 1) for name in names)))
    assert to_sorted_rows(store.read()) == [(name, 1) for name in names]

    store.replace(make_df(("007", 2)), dict.fromkeys(set(names) - {"kept"}, "stamp"))
    reopened = outputs.partitioned("store")
    assert to_sorted_rows(reopened.read()) == [("007", 2), ("kept", 1)]
    assert list(reopened.outdated(dict.fromkeys([*names, "new"], "stamp"))) == [
        "kept",
        "new",
    ]
    assert spark.read.parquet(reopened.root).count() == 2
    assert len(reopened.superseded()) == 1
    assert len(reopened.write(make_df()).superseded()) == 2


@pytest.mark.parametrize("moves_before_the_stop", range(4))
def test_recovers_from_interrupted_partition_swap(
    spark, outputs, monkeypatch, moves_before_the_stop
):
    def make_df(value: int, blocks: str):
        return create_local_df(
            spark, [(block, value) for block in blocks], "block_id string, n int"
        )

    def move_or_interrupt(fs, source, target):
        if next(move_counter) == moves_before_the_stop:
            raise KeyboardInterrupt
        original_move(fs, source, target)

    store = outputs.partitioned("store").write(make_df(1, "abc"))
    original_move = FileSystemClient.move
    move_counter = count()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileSystemClient, "move", move_or_interrupt)
        store.replace(make_df(2, "ab"), {"a": 2, "b": 2})
    assert outputs.partitioned("store").outdated({"a": 2, "b": 2}) == {}
    assert to_sorted_rows(spark.read.parquet(store.root)) == [
        (1, "c"),
        (2, "a"),
        (2, "b"),
    ]


def test_refuses_to_overwrite_unmanaged_directory(spark, outputs):
    unmanaged_file = write_text(
        Path(outputs.folder) / "collated/notes.txt", ["not ours"]
    )
    with pytest.raises(InputError, match="no job of this library wrote"):
        outputs.collated().write(spark.range(1))
    assert Path(unmanaged_file).exists()


def test_diff_handles_more_blocks_than_max_names(spark, tmp_path):
    blocks = range(MAX_NAMES + 1)
    tables_dir = write_tables(
        tmp_path,
        block_variants=[
            ("7", "chr1", 9, "gone", "A", "C"),
            ("8", "chr1", 5, "new", "A", "C"),
        ],
        list_revisions=[
            (1, str(block), "chr1", 5, "new", "A", "C") for block in blocks
        ],
    )
    change_counts_df = (
        diff_revised_lists(spark, tables_dir).groupBy("change_kind").count()
    )
    assert to_sorted_rows(change_counts_df) == [("added", MAX_NAMES), ("removed", 1)]


def test_restart_reprocesses_only_incomplete_blocks(
    spark, tables, outputs, monkeypatch
):
    original_record = PartitionedStore._record

    def interrupt_second_step(store, *args):
        if store.exists:
            raise KeyboardInterrupt
        original_record(store, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedStore, "_record", interrupt_second_step)
        count_blocks_resumably(spark, tables, outputs.folder, blocks_per_step=1)

    result_df = count_blocks_resumably(spark, tables, outputs.folder)
    expected_attempts = [("chr10_0_1000", 1), ("chr1_0_1000", 2), ("chr2_0_1000", 2)]
    assert (
        to_sorted_rows(result_df.select("block_id", "attempt").distinct())
        == expected_attempts
    )
    assert to_sorted_rows(result_df.select(result_df.columns[:6])) == sorted(
        TABLES["block_variants"]
    )
    assert result_df.groupBy().sum("cell_total", "rocc", "uce").first() == (5, 8, 0)
    assert len(outputs.partitioned("block_totals").superseded()) == 1

    mtimes_before = get_file_mtimes(outputs.folder)
    assert_tables_equal(
        count_blocks_resumably(spark, tables, outputs.folder), result_df
    )
    assert get_file_mtimes(outputs.folder) == mtimes_before


def test_block_failure_is_isolated_and_removes_collated_table(spark, tables, outputs):
    def run_with_overlap_depth(depth: int) -> dict[str, str]:
        overlapping_intervals = [("B_cell", "chr2", 49, 50)] * depth
        write_table(
            tables, "track_intervals", TABLES["track_intervals"] + overlapping_intervals
        )
        report_df = run_blocks_keep_going(spark, tables, outputs.folder)
        return dict(report_df.select("block_id", "status").collect())

    write_table(tables, "ld_blocks", TABLES["ld_blocks"][:3])
    assert set(run_with_overlap_depth(127).values()) == {"done"}
    assert outputs.collated().read().agg({"B_cell": "max"}).first()[0] == 127

    assert run_with_overlap_depth(128)["chr2_0_1000"] == "count_overflow"
    assert set(outputs.partitioned("block_counts").folders()) == {
        "chr1_0_1000",
        "chr10_0_1000",
    }
    assert not outputs.collated().is_current(None)
    assert not Path(outputs.collated().root).exists()
    assert spark.read.parquet(f"{outputs.folder}/block_counts").count() == 8


def test_block_rebuild_is_incremental_and_idempotent(spark, tables, outputs):
    def rebuild(*revisions: tuple[int, str]) -> list[tuple]:
        write_table(
            tables,
            "list_revisions",
            [
                (revision_id, *list_row(variant_id))
                for revision_id, variant_id in revisions
            ],
        )
        result_df = rebuild_revised_blocks(spark, tables, outputs.folder)
        return to_sorted_rows(
            result_df.where("chrom = 'chr1'").select("revision_id", "pos", "cell_total")
        )

    assert len(rebuild()) == 7
    old_versions = outputs.partitioned("current_totals").versions()
    assert rebuild((2, "chr1_160_A_C")) == [(2, 160, 1)]
    new_versions = outputs.partitioned("current_totals").versions()
    assert [
        block for block in old_versions if old_versions[block] != new_versions[block]
    ] == ["chr1_0_1000"]

    mtimes_before = get_file_mtimes(outputs.folder)
    assert rebuild((2, "chr1_160_A_C")) == rebuild((1, "chr1_5_A_C")) == [(2, 160, 1)]
    assert get_file_mtimes(outputs.folder) == mtimes_before


def test_new_tracks_are_merged_without_recounting_old_ones(spark, tables, outputs):
    update_overlap_table(spark, tables, outputs.folder)
    write_table(tables, "cell_types", [("B_cell",), ("A.new, one",)])
    write_table(tables, "track_intervals", [("A.new, one", "chr1", 199, 200)])
    merged_df = update_overlap_table(spark, tables, outputs.folder)
    assert merged_df.columns[3:] == ["A.new, one", "B_cell"]
    assert merged_df.where("variant_id = 'chr1_200_C_A'").first()[3:] == (1, 2)

    mtimes_before = get_file_mtimes(outputs.folder)
    update_overlap_table(spark, tables, outputs.folder)
    assert get_file_mtimes(outputs.folder) == mtimes_before


def test_score_release_applies_inserts_updates_and_deletes(spark, tables, outputs):
    update_stored_scores(spark, tables, outputs.folder)
    release = [
        ("chr1", 110, "C", "T", "T1", None, 0.1),
        ("chr2", 50, "G", "A", "T1", None, 0.9),
    ]
    write_table(tables, "missense_scores", release)
    assert to_sorted_rows(update_stored_scores(spark, tables, outputs.folder)) == [
        ("chr1_110_C_T", 0.75, 0.1, "updated"),
        ("chr1_200_C_A", 0.25, None, "deleted"),
        ("chr2_50_G_A", None, 0.9, "inserted"),
    ]
    score_store = outputs.table("variant_scores")
    assert to_sorted_rows(score_store.read()) == [
        ("chr1_110_C_T", 0.1),
        ("chr2_50_G_A", 0.9),
    ]

    mtimes_before = get_file_mtimes(score_store.root)
    rerun_df = update_stored_scores(spark, tables, outputs.folder)
    assert {row.outcome for row in rerun_df.collect()} == {"unchanged"}
    assert get_file_mtimes(score_store.root) == mtimes_before


def test_split_writes_one_list_per_containing_block(spark, tables, outputs):
    misassigned_rows = [
        ("chr1_0_1000", *list_row(variant_id)[1:])
        for variant_id in ("chr3_7_A_C", "chrX_7_A_C")
    ]
    write_table(tables, "block_variants", misassigned_rows)
    split_variants_into_blocks(spark, tables, outputs.folder)
    block_folders = outputs.text_per_block("lists").folders()
    assert {
        block: read_output_lines(folder) for block, folder in block_folders.items()
    } == {
        "chr3_0_1000": [
            "chrom\tpos\tvariant_id\tref_allele\talt_allele",
            "chr3\t7\tchr3_7_A_C\tA\tC",
        ]
    }
    quarantined_df = outputs.quarantine("unfiled_variants").read()
    assert to_sorted_rows(quarantined_df.select("chrom", "reason")) == [
        ("chrX", "no_block")
    ]


def test_validation_accounts_for_every_row(spark, awkward_dir, outputs):
    invalid_df = validate_variant_lists(spark, awkward_dir, outputs.folder)
    input_df = spark.read.parquet(f"{awkward_dir}/block_variants.parquet")
    valid_df = outputs.table("clean_lists").read()
    assert (
        valid_df.count() + sum(row.copies for row in invalid_df.collect())
        == input_df.count()
    )

    report = validate_intervals(spark, awkward_dir, outputs.folder).collect()
    invalid_count = sum(row.total_rows - row.sound_rows for row in report)
    assert outputs.quarantine("intervals").read().count() == invalid_count


def test_track_column_is_renamed_only_on_name_collision():
    columns = resolve_track_column_names(
        ["TF", "TF_track", "a.b", "A.B"], ["chrom", "tf"]
    )
    assert columns == ["TF_track_track", "TF_track", "a.b", "A.B_track"]


def test_materialized_table_uses_shared_folder_and_is_deleted_on_exit(spark):
    with materialized(spark.range(5), "numbers") as df:
        file = df.inputFiles()[0].removeprefix("file://")
        assert file.startswith(get_shared_folder(spark).removeprefix("file:"))
        assert df.count() == 5
    assert not Path(file).exists()


def test_tuning_defaults_preserve_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        apply_tuning_defaults(session).conf.get("spark.sql.autoBroadcastJoinThreshold")
        == "-1"
    )
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"


def test_job_does_not_modify_session_config(spark, tables):
    session = spark.newSession()
    conf_before = session.conf.getAll
    update_stored_scores(session, tables)
    assert session.conf.getAll == conf_before
