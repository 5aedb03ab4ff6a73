"""Tests for token budget allocation, using hand-computed values, and for sampling to fill each budget."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import needs_tokenizers, stored, table, with_conflicting_columns
from varloom.errors import InputError
from varloom.llm import mixing
from varloom.llm.mixing import MixLevel, compute_leaf_budgets, mix_documents
from varloom.llm.queries import STANDARD_MIX_LEVELS, mixed_documents

DOCS_SCHEMA = "doc_id long, domain string, lang string, source string, n_tokens long"
LEVELS = (
    MixLevel("domain", {"web": 3, "books": 1}),
    MixLevel("lang", {"en": 2, "fr": 1, ("books", "fr"): 2}),
    MixLevel("source"),
)
LEAVES = ("web en a", "web en b", "web fr c", "books en d", "books fr e")


@pytest.mark.parametrize(
    ("supplies", "expected"),
    [
        ((999, 999, 999, 999, 999), (300, 300, 300, 150, 150)),
        # A sibling source covers the shortfall; other budgets are unchanged.
        ((100, 999, 999, 999, 999), (100, 500, 300, 150, 150)),
        # A language's shortfall is reallocated to the other language in the same domain.
        ((100, 200, 999, 999, 999), (100, 200, 600, 150, 150)),
        # Budget moves to the other domain only when a whole domain has a shortfall.
        ((100, 200, 400, 999, 100), (100, 200, 400, 400, 100)),
        ((10, 20, 30, 40, 50), (10, 20, 30, 40, 50)),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, supplies, expected):
    docs_df = table(
        spark,
        [(0, *leaf.split(), n_tokens) for leaf, n_tokens in zip(LEAVES, supplies)],
        DOCS_SCHEMA,
    )
    actual = {
        " ".join(row.path): row.budget
        for row in compute_leaf_budgets(docs_df, LEVELS, 1_200).collect()
    }
    assert actual == dict(zip(LEAVES, expected))


def test_fills_leaf_budgets_in_seeded_order_per_epoch(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK_DOCUMENTS", 16)
    rng = random.Random(1)
    leaves = rng.choices(LEAVES, (20, 1, 2, 3, 1), k=500)
    rows = [
        (doc_id, *leaf.split(), rng.randint(1, 99))
        for doc_id, leaf in enumerate(leaves)
    ]
    docs_df = table(spark, rows, DOCS_SCHEMA)
    hashed_docs = docs_df.selectExpr(
        "*", "transform(array(0, 1, 2), e -> xxhash64(7, e, doc_id, n_tokens))"
    )
    hashed_docs = hashed_docs.collect()

    expected = []
    for leaf in compute_leaf_budgets(docs_df, LEVELS, 20_003, max_epochs=3).collect():
        leaf_rows, remaining_budget = [
            row for row in hashed_docs if list(row[1:4]) == leaf.path
        ], leaf.budget
        for epoch in range(3):
            for _, row in sorted((row[-1][epoch], row) for row in leaf_rows):
                if remaining_budget > 0:
                    expected.append(
                        (row.doc_id, epoch, min(remaining_budget, row.n_tokens))
                    )
                remaining_budget -= row.n_tokens
    result_df = mix_documents(docs_df, LEVELS, 20_003, max_epochs=3, seed=7)
    assert sorted(result_df.select("doc_id", "epoch", "n_taken").collect()) == sorted(
        expected
    )
    assert sum(n_taken for *_, n_taken in expected) == 20_003
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}


def test_handles_edge_case_rows(spark):
    rows = [(None, None, None, None, 10)] * 3 + [(1, "web", "en", "a", 10**12)]
    rows += [
        (2, "spam", "en", "a", 10),
        (3, "web", "en", "a", None),
        (4, "web", "en", "a", 0),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "EPOCH", "rest", "budget"
    )
    levels = MixLevel("domain", {"spam": 0}), MixLevel("lang"), MixLevel("source")
    actual = (
        mix_documents(docs_df, levels, 50)
        .select("doc_id", "epoch", "n_taken", "rest")
        .collect()
    )
    assert Counter(row[:3] for row in actual) == {
        (None, 0, 10): 2,
        (None, 0, 5): 1,
        (1, 0, 25): 1,
    }
    assert {row.rest for row in actual} == {"theirs"}
    assert mix_documents(docs_df, levels, 0).count() == 0
    assert mix_documents(docs_df.limit(0), levels, 50).count() == 0


def test_rejects_negative_weights():
    with pytest.raises(InputError, match="not negative"):
        MixLevel("lang", {"en": -1})


@needs_tokenizers
def test_standard_mix_matches_domain_weights(spark, sample_dir):
    rows = mixed_documents(spark, sample_dir).collect()
    total_tokens = sum(row.n_taken for row in rows)
    for domain, weight in STANDARD_MIX_LEVELS[0].weights.items():
        assert (
            abs(
                sum(row.n_taken for row in rows if row.domain == domain)
                - weight * total_tokens
            )
            <= 1
        )
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert {row.doc_id for row in rows} < {
        doc["doc_id"] for doc in stored(sample_dir, "documents")
    }
