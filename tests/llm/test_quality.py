"""Tests for both quality filters: exact counts, held-out accuracy, calibration and edge cases."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    table,
    with_conflicting_columns,
)
from varloom.llm.additive import fit_additive
from varloom.llm.frames import read_table
from varloom.llm.linear import sigmoid
from varloom.llm.quality_model import fit_quality_model, score_quality
from varloom.llm.quality_rules import apply_quality_rules, calibrate, fit_wording_model
from varloom.llm.queries import quality_scores, quality_verdicts
from varloom.llm.sampling import sample_by_label
from varloom.llm.signals import compute_base_counts, compute_text_signals
from varloom.llm.texts import TextBuffer, TokenizedTexts

LABELS_SCHEMA = "doc_id long, quality int"
parametrize_filters = pytest.mark.parametrize(
    ("fit", "apply", "score"),
    [
        (fit_quality_model, score_quality, "score"),
        (fit_wording_model, apply_quality_rules, "probability"),
    ],
)
edge_case_texts = st.lists(
    st.none() | st.text("ab #|é 🙂 \n\n\t\r\x00", max_size=40), min_size=1
)


def spam(seed: int) -> str:
    """Generate synthetic spam that passes the length and repetition checks."""
    return generate_text(seed, 70).replace(" ", "$$$ ")


@settings(deadline=None)
@given(edge_case_texts)
def test_base_counts_match_brute_force(strings):
    texts = TextBuffer.of(pa.array(["cut off", *strings], pa.string())[1:])
    counts = compute_base_counts(texts, TokenizedTexts.of(texts))
    actual = [
        {name: values[i] for name, values in counts.items()}
        for i in range(len(strings))
    ]
    assert actual == [brute_force.base_counts(text) for text in strings]


@settings(deadline=None, max_examples=30)
@given(edge_case_texts)
def test_signals_are_independent_of_batching(strings):
    def compute_signals(batch: list) -> dict:
        texts = TextBuffer.of(pa.array(batch, pa.string()))
        return compute_text_signals(texts, TokenizedTexts.of(texts))

    batched = compute_signals(strings)
    for i, text in enumerate(strings):
        unbatched = compute_signals([text])
        assert {n: v[i] for n, v in batched.items()} == {
            n: v[0] for n, v in unbatched.items()
        }


def test_pure_interaction_requires_pairwise_term():
    features = np.random.default_rng(1).uniform(-1, 1, (6_000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def fit_and_evaluate(n_pairs: int):
        model = fit_additive(
            features[:4_000], labels[:4_000], np.ones(4_000), 40, n_pairs
        )
        return model, np.mean(
            (model.probabilities(features[4_000:]) > 0.5) == labels[4_000:]
        )

    model, accuracy = fit_and_evaluate(1)
    assert model.terms[-1].features == (1, 3)
    assert accuracy > 0.95
    assert fit_and_evaluate(0)[1] < 0.6


def test_additive_model_fits_non_monotonic_curve():
    rng = np.random.default_rng(2)
    features = rng.uniform(-3, 3, (20_000, 1))
    true_probs = sigmoid(2 * np.cos(2 * features[:, 0]))
    model = fit_additive(
        features, rng.binomial(1, true_probs), np.ones(len(true_probs)), 200, 0
    )
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.03


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(3)
    margins = rng.normal(0, 5, 20_000)
    labels = rng.binomial(1, sigmoid(0.3 * margins - 1))
    assert calibrate(margins, labels, np.ones(len(labels))) == pytest.approx(
        (0.3, -1), abs=0.05
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(5_000).selectExpr("id AS doc_id", "string(id) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id >= 7) AS label")
    sample, label_counts = sample_by_label(docs, labels, 20)
    assert label_counts == {0: 7, 1: 4_993}
    assert sorted(sample.groupBy("label").count().collect()) == [(0, 7), (1, 20)]
    assert set(sample.collect()) == set(
        sample_by_label(docs, labels.repartition(5), 20)[0].collect()
    )


@parametrize_filters
def test_fitting_and_scoring_handle_edge_case_rows(spark, fit, apply, score):
    texts = [spam(i) if i % 3 == 0 else generate_text(i, 70) for i in range(90)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(0, 150_000)]),
        (1, texts[1]),
        (None, "a"),
    ]
    docs = table(spark, rows, "doc_id long, text string")
    valid_labels = [(i, int(i % 3 > 0)) for i in range(60)]
    edge_case_labels = [(1, 1), (None, 1), (61, None), (62, 7), (90, 0), (999, 0)]
    labels = table(spark, valid_labels + edge_case_labels, LABELS_SCHEMA)
    docs = with_conflicting_columns(docs, score.upper(), "label", "kept", "n_words")
    scored_rows = apply(
        docs, fit(docs, with_conflicting_columns(labels, "text", "label"))
    ).collect()

    assert len(scored_rows) == len(texts) + len(EDGE_CASE_TEXTS) + 3
    scores = {row.text: row[score] for row in scored_rows}
    assert all(0 <= value <= 1 for value in scores.values())
    assert [scores[text] >= 0.5 for text in texts[60:]] == [
        i % 3 > 0 for i in range(60, 90)
    ]
    assert scores[None] == scores[""]


@parametrize_filters
def test_classifies_structurally_similar_texts_by_vocabulary(spark, fit, apply, score):
    texts = [
        generate_text(i, 80, "ka lo mi te" if i % 4 else "ka lo mi zu")
        for i in range(300)
    ]
    docs = documents(spark, texts)
    labels = [(i, int(i % 4 > 0)) for i in range(300)]
    scored_df = apply(docs, fit(docs, table(spark, labels[:200], LABELS_SCHEMA))).where(
        "doc_id >= 200"
    )
    assert (
        sorted((row.doc_id, row[score] >= 0.5) for row in scored_df.collect())
        == labels[200:]
    )


@parametrize_filters
@pytest.mark.parametrize(
    ("known", "low", "high"), [([], 0.5, 0.5), ([(0, 0), (1, 0)], 0.1, 0.3)]
)
def test_score_is_constant_with_fewer_than_two_classes(
    spark, fit, apply, score, known, low, high
):
    docs = documents(spark, ["one", "two two", None])
    model = fit(docs, table(spark, known, LABELS_SCHEMA))
    (value,) = {row[score] for row in apply(docs, model).collect()}
    assert low <= value <= high
    assert apply(documents(spark, []), model).count() == 0


def test_rule_thresholds_are_inclusive(spark):
    def make_text(n_unique: int, n_repeated: int) -> str:
        return " ".join([f"w{i}" for i in range(n_unique)] + ["same"] * n_repeated)

    docs = documents(
        spark,
        [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)],
    )
    scored_df = apply_quality_rules(
        docs, fit_wording_model(docs, table(spark, [], LABELS_SCHEMA))
    )
    verdicts = scored_df.orderBy("doc_id").select("base_failed", "kept").collect()
    assert verdicts == [(True, False), (False, True), (False, True), (True, False)]


def test_additive_model_is_accurate_on_held_out_labels(spark, larger_dir):
    labels = {row["doc_id"]: row["quality"] for row in stored(larger_dir, "labels")}
    scored_rows = quality_scores(spark, larger_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scored_rows)
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in scored_rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.97


def test_wording_model_is_accurate_on_held_out_labels(spark, larger_dir):
    docs, labels = (
        read_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    scored_df = apply_quality_rules(
        docs, fit_wording_model(docs, labels.where("doc_id % 3 > 0"))
    )
    rows = (
        scored_df.join(labels.where("doc_id % 3 = 0"), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert any(row.quality == 0 for row in rows)
    assert np.mean([row.kept == row.quality for row in rows]) > 0.97
    assert np.mean([(row.probability - row.quality) ** 2 for row in rows]) < 0.02


def test_verdicts_include_exact_counts_for_every_sample_document(spark, sample_dir):
    verdicts = {
        row.doc_id: row.asDict()
        for row in quality_verdicts(spark, sample_dir).collect()
    }
    for doc in stored(sample_dir, "documents"):
        assert (
            brute_force.base_counts(doc["text"]).items()
            <= verdicts[doc["doc_id"]].items()
        )
