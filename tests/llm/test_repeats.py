"""Tests that substring deduplication matches a brute-force count of every window."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import get_retained_segments, find_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows
from varloom.errors import InputError
from varloom.llm import passages, repeats
from varloom.llm.passages import read_passages
from varloom.llm.queries import repeated_strings
from varloom.llm.repeats import remove_duplicate_substrings
from varloom.llm.suffix_index import SuffixIndex


def generate_texts_with_repeats(window: int) -> list[str | None]:
    """Generate texts with repeated substrings near the window length, in varied arrangements."""
    rng = random.Random(window)
    common = generate_text(1, 2 * window)
    letters = generate_text(2, window, "a b c d e f g h")
    texts = [
        *EDGE_CASE_TEXTS,
        common,
        common,
        *(apply_random_edits(common, seed, 4) for seed in range(5)),
    ]
    for i in range(40):
        start = rng.randrange(window)
        length = window + rng.randint(-3, 30)
        texts.append(
            generate_text(10 + i, i % 7)
            + common[start : start + length]
            + generate_text(90 + i, 9)
        )
    texts += [f"<{letters[:window]}>", f"({letters[:window]})"]
    texts += [f"<{letters[-window + 1 :]}>", f"({letters[-window + 1 :]})"]
    texts += [
        "q" * window,
        "r" * (window + 1),
        "st" * (window // 2 + 1),
        "u\x00" * window,
    ]
    # The first and last characters differ by only one UTF-8 byte, so span boundaries split them.
    texts += [f"é{letters[99:][:window]}é", f"©{letters[99:][:window]}è"]
    repeated = generate_text(3, window)
    texts += [
        f"{repeated}|{repeated}",
        repeated[::-1][: window - 1],
        repeated[::-1][: window - 1],
    ]
    return texts + ["".join(rng.choices("ab", (9, 1), k=6 * window)) for _ in range(4)]


def assert_matches_brute_force(
    actual: list, texts: list[str | None], window: int
) -> None:
    assert len(actual) == len(texts)
    for row, text, spans in zip(actual, texts, find_repeated_spans(texts, window)):
        segments = get_retained_segments(text, spans)
        assert (row.spans, row.kept) == (spans, b"".join(segments))
        assert (
            row.n_bytes == len((text or "").encode()) == row.n_removed + len(row.kept)
        )
        assert row.text == (
            text and "".join(segment.decode(errors="ignore") for segment in segments)
        )


def test_matches_brute_force_with_null_ids(spark):
    texts = [*generate_texts_with_repeats(200), generate_text(4, 40_000)]
    docs = [(None, *row) for row in enumerate(texts)]
    docs = table(spark, docs, "doc_id long, n int, text string")
    actual = (
        remove_duplicate_substrings(
            with_conflicting_columns(docs, "kept", "data", "end")
        )
        .orderBy("n")
        .collect()
    )
    assert_matches_brute_force(actual, texts, 200)
    assert {row.data for row in actual} == {"theirs"}


def test_splitting_skewed_anchors_preserves_result(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED_WINDOWS", 12)
    monkeypatch.setattr(repeats, "SHARD_WINDOWS", 200)
    monkeypatch.setattr(passages, "LONGEST_RUN", 16)
    texts = generate_texts_with_repeats(40)
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, texts), window=40, batches=3
    )
    assert_matches_brute_force(deduplicated_df.orderBy("doc_id").collect(), texts, 40)


def test_long_texts_with_thousands_of_spans(spark):
    long_text = generate_text(5, 150_000)
    texts = [long_text, apply_random_edits(long_text, 1, 5_000)]
    actual = (
        remove_duplicate_substrings(documents(spark, texts), window=40)
        .orderBy("doc_id")
        .collect()
    )
    assert_matches_brute_force(actual, texts, 40)
    assert len(actual[0].spans) > 3_000


@pytest.mark.parametrize("texts", [[], [None, "", "short", generate_text(1, 300)]])
def test_corpus_without_repeats_is_unchanged(spark, texts):
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, texts))
        .orderBy("doc_id")
        .collect(),
        texts,
        200,
    )


def test_incremental_index_merges_levels_and_finds_all_repeats(spark, tmp_path):
    texts = [text or "" for text in generate_texts_with_repeats(32)]
    random.Random(1).shuffle(texts)
    chunks_df = documents(spark, texts).selectExpr(
        "doc_id", "binary(string(doc_id)) AS key", "0 AS start", "binary(text) AS data"
    )
    covered_offsets = defaultdict(set)
    batch_size = len(texts) // 6 + 1
    for batch_id, expected_sizes in enumerate([[1], [2], [2, 1], [4], [4, 1], [4, 2]]):
        index = SuffixIndex(spark, str(tmp_path), window=32, shards=3)
        batch_df = chunks_df.where(F.floor(F.col("doc_id") / batch_size) == batch_id)
        for key, start, end in index.add(read_passages(batch_df, 32)).collect():
            covered_offsets[int(key)].update(range(start, end))
        assert index.level_sizes() == expected_sizes
        for doc_id, spans in enumerate(
            find_repeated_spans(texts[: batch_size * (batch_id + 1)], 32)
        ):
            assert covered_offsets[doc_id] == {
                offset for span in spans for offset in range(*span)
            }

    with pytest.raises(InputError, match="was made with"):
        SuffixIndex(spark, str(tmp_path), window=64, shards=3)


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = stored(sample_dir, "documents")
    expected = []
    for doc, spans in zip(
        docs, find_repeated_spans([doc["text"] for doc in docs], 200)
    ):
        n_bytes = len(doc["text"].encode())
        retained = b"".join(get_retained_segments(doc["text"], spans))
        digest = hashlib.sha256(retained).hexdigest()
        expected.append(
            (doc["doc_id"], n_bytes, n_bytes - len(retained), len(spans), digest)
        )
    assert to_sorted_rows(repeated_strings(spark, sample_dir)) == sorted(expected)
