"""Tests that a persisted suffix index recovers from a failed batch."""

from __future__ import annotations

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import documents, generate_text
from varloom.llm.passages import read_passages
from varloom.llm.suffix_index import LevelShard, SuffixIndex


def test_batch_can_be_retried_after_partial_failure(spark, tmp_path, monkeypatch):
    text = generate_text(1, 30, "a b c d e f g h")

    def add_batch(key: str) -> list:
        columns = f"binary('{key}') AS key", "0 AS start", "binary(text) AS data"
        passages = read_passages(documents(spark, [text]).selectExpr(*columns), 32)
        return (
            SuffixIndex(spark, str(tmp_path), window=32, shards=2)
            .add(passages)
            .collect()
        )

    assert add_batch("first") == []
    with monkeypatch.context() as patch, pytest.raises(
        PythonException, match="ZeroDivision"
    ):
        # Inject a failure partway through the batch.
        patch.setattr(LevelShard, "scan", lambda *_: 1 / 0)
        add_batch("second")
    covered_offsets = {
        (key, offset)
        for key, start, end in add_batch("second")
        for offset in range(start, end)
    }
    assert covered_offsets == {
        (key, offset) for key in (b"first", b"second") for offset in range(len(text))
    }
    assert SuffixIndex(spark, str(tmp_path), window=32, shards=2).level_sizes() == [2]
