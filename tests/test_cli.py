"""Tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support import to_sorted_rows, write_tables
from tests.worked_example import TABLES
from varloom.cli import all_jobs, main


def test_job_reads_options_from_file_and_writes_result(spark, tmp_path):
    input_dir = write_tables(tmp_path / "tables", **TABLES)
    (tmp_path / "options").write_text(f"--width=250\n--result={tmp_path}/result\n")
    main(["variant_density_windows", input_dir, f"@{tmp_path}/options"])
    result = pq.read_table(
        tmp_path / "result", columns=["chrom", "window_start", "variants"]
    )
    assert to_sorted_rows(result) == [
        ("chr1", 0, 4),
        ("chr1", 250, 3),
        ("chr10", 0, 1),
        ("chr2", 0, 1),
    ]


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["collate_strict", str(tmp_path / "absent.parquet")])
    assert "absent.parquet does not exist" in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())
