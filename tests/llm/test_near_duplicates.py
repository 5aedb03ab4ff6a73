"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import compute_component_ids, get_shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, to_sorted_rows
from varloom.llm import near_duplicates
from varloom.llm.minhash import LshBanding, compute_parity_bitmaps, build_shingle_sets
from varloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from varloom.llm.queries import near_duplicate_groups


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def generate_threshold_texts() -> list[str | None]:
    """Generate synthetic texts with similarities above, below and exactly at the threshold."""
    base = generate_text(1, 200)
    passage = generate_text(2, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "one ",
        "É",
        "é",
        "two\twords",
        "TWO words",
    ]
    texts += [base] * 20 + [
        apply_random_edits(base, seed, 1 + seed % 16) for seed in range(70)
    ]
    # Edited copies whose original is absent, and unrelated texts that share a long passage.
    texts += [
        apply_random_edits(generate_text(3, 200), seed, 2 + seed % 9)
        for seed in range(60)
    ]
    texts += [f"{passage} {generate_text(100 + i, 5 + i)}" for i in range(60)]
    # A transitive chain with disjoint ends, and pairs sharing 80/100 and 79/100 two-word shingles.
    texts += [make_numbered_words("c", 10 * i, 10 * i + 100) for i in range(25)]
    texts += [
        make_numbered_words(prefix, 0, length)
        for prefix, length in zip("eeff", (101, 81, 101, 80))
    ]
    random.Random(1).shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \n\t ", max_size=20), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_overlap(texts, width):
    hashes, offsets = build_shingle_sets(pa.array(texts, pa.string()), width)
    hashed_sets = np.split(hashes, offsets[1:-1])
    exact_sets = [get_shingles(text, width) for text in texts]
    assert list(map(len, hashed_sets)) == list(map(len, exact_sets))
    assert [len(set(h) & set(hashed_sets[0])) for h in hashed_sets] == [
        len(s & exact_sets[0]) for s in exact_sets
    ]
    parity = compute_parity_bitmaps(hashes, offsets)
    hamming_distances = np.unpackbits((parity ^ parity[0]).view(np.uint8), axis=1).sum(
        axis=1
    )
    assert all(hamming_distances <= [len(s ^ exact_sets[0]) for s in exact_sets])


@pytest.mark.parametrize(
    ("shared", "similarity"), [(60, 3 / 7), (80, 2 / 3), (90, 9 / 11)]
)
def test_tensored_lsh_collision_rate_matches_theory(shared, similarity):
    banding = LshBanding.for_threshold(0.8, 1e-4)
    assert (banding.halves * banding.hashes_per_half, banding.tables) == (92, 253)
    starts = (0, 100 - shared)
    texts = [
        make_numbered_words(f"p{pair}w", start, start + 100)
        for pair in range(2_000)
        for start in starts
    ]
    keys = banding.half_keys(*build_shingle_sets(pa.array(texts), 1))
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    assert collisions.mean() / banding.halves == pytest.approx(similarity**4, abs=0.01)
    assert np.mean(collisions < 2) == pytest.approx(
        banding.miss_rate(similarity), abs=0.025
    )


@pytest.mark.parametrize(("width", "first_leaders"), [(2, 2), (5, 2), (2, 0)])
def test_groups_match_brute_force_near_threshold(
    spark, monkeypatch, width, first_leaders
):
    monkeypatch.setattr(near_duplicates, "FIRST_LEADERS", first_leaders)
    texts = dict(enumerate(generate_threshold_texts()))
    component_ids = compute_component_ids(texts, width)
    expected = [
        (n, len(get_shingles(t, width)), component_ids[n], component_ids[n] == n)
        for n, t in texts.items()
    ]
    groups_df = group_near_duplicates(
        documents(spark, texts.values()), SimilarityConfig(width)
    )
    assert to_sorted_rows(groups_df) == expected


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 120_000)
    short_text = generate_text(2, 60)
    expected_rows = [
        (1, long_text),
        (1, short_text),
        (2, None),
        (3, None),
        (None, "without an id"),
    ]
    duplicate_rows = [
        (7, apply_random_edits(long_text, 1, 50)),
        (None, short_text),
        (1, short_text),
        (2, None),
    ]
    docs = table(spark, expected_rows + duplicate_rows, "doc_id long, text string")
    docs = with_conflicting_columns(docs, "kept", "identity")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        expected_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_groups_match_reference_sql(spark, larger_dir):
    expected = run_reference_sql(near_duplicate_groups, larger_dir, "documents")
    assert_tables_equal(near_duplicate_groups(spark, larger_dir), expected)
