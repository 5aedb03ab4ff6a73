"""Tests that streaming jobs handle out-of-order data and replay batches idempotently."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import BASE_TIMESTAMP
from tests.support import make_arrow_table, to_sorted_rows, write_tables
from tests.worked_example import TABLES, list_row
from varloom.sinks import stores
from varloom.sinks.outputs import Outputs
from varloom.streaming import lists, tracks
from varloom.streaming.arrivals import Arrivals

SOON = BASE_TIMESTAMP + timedelta(hours=24)
LATE = BASE_TIMESTAMP + timedelta(days=30)


def make_revision(revision_id: int, variant_id: str, received_at=SOON) -> tuple:
    return (
        revision_id,
        *list_row(variant_id),
        BASE_TIMESTAMP + timedelta(minutes=revision_id),
        received_at,
    )


INVALID_REVISION = (9, "chr2_0_1000", None, 1, "x", "A", "C", BASE_TIMESTAMP, SOON)
REVISIONS = [
    [
        make_revision(2, "chr1_7_A_C", LATE),
        make_revision(2, "chr1_7_A_C", LATE),
        INVALID_REVISION,
    ],
    [
        make_revision(2, "chr1_7_A_C"),
        make_revision(2, "chr1_200_C_A"),
        make_revision(1, "chr1_7_A_C", LATE),
        make_revision(3, "chr2_50_G_A"),
    ],
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("tables"), **TABLES)


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Run a job on two batches, forcing a replay by failing between the first write and commit."""
    original_feed = Arrivals.feed

    def failing_feed(arrivals, stream, store, process_batch, **options):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        original_feed(arrivals, stream, store, process_then_fail, **options)

    def run(job, table_name: str, batches: list[list[tuple]]):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        start_job = partial(
            job, spark, Arrivals(str(input_dir), 1), output=str(tmp_path / "out")
        )
        pq.write_table(
            make_arrow_table(table_name, batches[0]), input_dir / "first.parquet"
        )
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Arrivals, "feed", failing_feed)
            start_job()
        pq.write_table(
            make_arrow_table(table_name, batches[1]), input_dir / "second.parquet"
        )
        return start_job()

    return run


def test_annotates_each_row_exactly_once(replay, tables):
    result_df = replay(
        partial(lists.annotate_arrivals, tables_dir=tables), "list_revisions", REVISIONS
    )
    assert to_sorted_rows(result_df.drop("block_id", "chrom", "pos")) == [
        (1, "chr1_7_A_C", 0, True, 1e-7, False, 0.0),
        (2, "chr1_200_C_A", 1, True, 1e-7, True, 0.25),
        (2, "chr1_7_A_C", 0, True, 1e-7, False, 0.0),
        (3, "chr2_50_G_A", 0, False, 1e-7, False, 0.0),
    ]


def test_latest_revision_applies_even_without_valid_rows(replay):
    assert to_sorted_rows(
        replay(lists.keep_current_lists, "list_revisions", REVISIONS)
    ) == [
        (*list_row("chr1_7_A_C"), 2, SOON),
        (*list_row("chr1_200_C_A"), 2, SOON),
    ]


def test_late_row_updates_novel_variant_registry(replay, tables):
    job = partial(lists.register_novel_variants, tables_dir=tables)
    assert to_sorted_rows(replay(job, "list_revisions", REVISIONS)) == [
        ("chr1", 7, "A", "C", 1, 2, BASE_TIMESTAMP + timedelta(minutes=1))
    ]


def test_late_rows_are_counted_by_event_date(replay):
    assert to_sorted_rows(
        replay(lists.monitor_deliveries, "list_revisions", REVISIONS)
    ) == [
        ("chr1_0_1000", date(2025, 3, 1), 5, 3, 0, LATE, 2),
        ("chr2_0_1000", date(2025, 3, 1), 2, 0, 1, SOON, 9),
    ]


def test_track_counts_accumulate_across_batches(replay, tables):
    peak = ("B_cell", "chr1", 150, 250)
    batches = [[peak, ("UCE", "chr2", 0, 99)], [peak, peak, ("a/b", "chr10", 69, 70)]]
    job = partial(tracks.keep_track_counts, tables_dir=tables)
    assert to_sorted_rows(replay(job, "track_intervals", batches)) == [
        ("chr1", 200, "B_cell", 3),
        ("chr10", 70, "a/b", 1),
        ("chr2", 50, "UCE", 1),
    ]


def all_jobs(tables_dir: str) -> list:
    lookup_jobs = (
        lists.annotate_arrivals,
        lists.register_novel_variants,
        tracks.keep_track_counts,
    )
    standalone_jobs = lists.keep_current_lists, lists.monitor_deliveries
    return [
        *(partial(job, tables_dir=tables_dir) for job in lookup_jobs),
        *standalone_jobs,
    ]


@pytest.mark.parametrize("number", range(5))
def test_empty_input_directory_returns_no_rows(spark, tables, tmp_path, number):
    (tmp_path / "inbox").mkdir()
    job = all_jobs(tables)[number]
    assert (
        job(spark, Arrivals(f"{tmp_path}/inbox"), output=f"{tmp_path}/out").collect()
        == []
    )


@pytest.mark.parametrize("number", range(4))
def test_batch_does_not_read_or_rewrite_unrelated_history(
    spark, tables, tmp_path, number
):
    def ingest_batch(batch_id: int) -> None:
        if number == 2:
            batch = make_arrow_table("track_intervals", [("B_cell", "chr1", 150, 250)])
        else:
            batch = make_arrow_table(
                "list_revisions", [make_revision(batch_id, "chr1_7_A_C")]
            )
        pq.write_table(batch, tmp_path / f"inbox/{batch_id}.parquet")
        all_jobs(tables)[number](
            spark, Arrivals(f"{tmp_path}/inbox"), output=f"{tmp_path}/out"
        )

    (tmp_path / "inbox").mkdir()
    ingest_batch(0)
    first_batch_files = list(tmp_path.glob("out/**/batch=0/part-*"))
    first_batch_bytes = sum(part.stat().st_size for part in first_batch_files)
    # Corrupt the first batch's files so that any attempt to read them fails.
    for part in first_batch_files:
        part.write_bytes(b"spoiled")
    ingest_batch(1)
    assert {part.read_bytes() for part in first_batch_files} == {b"spoiled"}
    second_batch_bytes = sum(
        part.stat().st_size for part in tmp_path.glob("out/**/batch=1/part-*")
    )
    assert second_batch_bytes == pytest.approx(first_batch_bytes, rel=0.5)


@pytest.mark.parametrize("number", range(4))
def test_batch_compaction_preserves_results(
    spark, tables, tmp_path, monkeypatch, number
):
    batches = [
        make_arrow_table("list_revisions", rows) for rows in (*REVISIONS, REVISIONS[0])
    ]
    if number == 2:
        batches = [
            make_arrow_table("track_intervals", [("B_cell", "chr1", 150, 250)])
        ] * 3
    (tmp_path / "inbox").mkdir()
    for batch_id, batch in enumerate(batches):
        pq.write_table(batch, path := tmp_path / f"inbox/{batch_id}.parquet")
        os.utime(path, (time.time() - 60 + batch_id,) * 2)

    monkeypatch.setattr(stores, "MERGED_BATCHES", 2)
    job = partial(all_jobs(tables)[number], spark)
    compacted_df = job(Arrivals(f"{tmp_path}/inbox", 1), output=f"{tmp_path}/merged")
    single_batch_df = job(Arrivals(f"{tmp_path}/inbox"), output=f"{tmp_path}/at_once")
    assert list(tmp_path.glob("merged/_history/*/merges/2.settled"))
    assert to_sorted_rows(compacted_df) == to_sorted_rows(single_batch_df) != []


def test_running_stream_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    outputs = Outputs(spark, tmp_path / "out")
    input_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        arrivals = Arrivals(str(input_dir), every="1 second")
        future = pool.submit(lists.keep_current_lists, spark, arrivals, outputs.folder)
        for batch_id, rows in enumerate(REVISIONS):
            pq.write_table(make_arrow_table("list_revisions", rows), tmp_path / "draft")
            (tmp_path / "draft").rename(input_dir / f"{batch_id}.parquet")
            deadline = time.monotonic() + 120
            while not (
                (tmp_path / f"out/list_changes/batch={batch_id}").exists()
                or future.done()
            ):
                if time.monotonic() > deadline:
                    break
                time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert to_sorted_rows(future.result().select("variant_id")) == [
        ("chr1_200_C_A",),
        ("chr1_7_A_C",),
    ]


def test_site_and_count_partitions_scale_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tracks, "TASK_ROWS", 500)
    spark.range(12_000).selectExpr(
        "'chr1' AS chrom", "id % 6000 AS pos", "'a' AS track", "2L AS overlap_count"
    ).write.parquet(f"{tmp_path}/changes")
    changes_df = spark.read.parquet(f"{tmp_path}/changes")
    sites_df = tracks._get_sorted_distinct_sites(changes_df)
    totals_df = tracks._sum_overlap_counts(changes_df)
    assert sites_df.collect() == [("chr1", pos) for pos in range(6_000)]
    assert to_sorted_rows(totals_df) == [("chr1", pos, "a", 4) for pos in range(6_000)]
    for grouped_df in (sites_df, totals_df):
        partition_sizes_df = (
            grouped_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert max(size for _, size in partition_sizes_df.collect()) <= 500


def test_deduplicates_heavily_skewed_site(spark, as_if_large):
    variants_df = spark.range(600).selectExpr(
        "'chr1' AS chrom", "if(id < 500, 7, id) AS pos"
    )
    assert [
        row.pos for row in tracks._get_sorted_distinct_sites(variants_df).collect()
    ] == [7, *range(500, 600)]
