"""Tests that a training sample respects its size limit when the input tables have duplicates."""

from __future__ import annotations

from collections import Counter

from varloom.llm.sampling import sample_by_label


def test_duplicate_ids_do_not_change_sample(spark):
    def draw_sample(copies: int) -> list:
        ids_df = spark.range(40 * copies).selectExpr("id % 40 AS doc_id")
        docs = ids_df.selectExpr("doc_id", "concat('text ', doc_id) AS text")
        sample, _ = sample_by_label(
            docs, ids_df.selectExpr("doc_id", "doc_id % 2 AS label"), 15
        )
        return sorted(sample.collect())

    sample = draw_sample(copies=200)
    assert Counter(row.label for row in sample) == {0: 15, 1: 15}
    assert sample == draw_sample(copies=1)
