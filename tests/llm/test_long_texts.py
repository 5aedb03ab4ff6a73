"""Tests that the n-gram models process long texts in chunks, saving memory without changing scores."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from varloom.llm import hashing, language, quality_rules
from varloom.llm.texts import TextBuffer, TokenizedTexts


def language_scores(strings: pa.Array) -> np.ndarray:
    weights = (
        np.random.default_rng(1).normal(size=(3, language.BUCKETS)).astype(np.float32)
    )
    families = ("a", "b"), ("c",)
    classifiers = {families: weights[0], (("a",), ("b",)): weights[1]}
    return language.LanguageModel(families, classifiers, weights[2] > 0).predict(
        strings
    )["score"]


def wording_scores(strings: pa.Array) -> np.ndarray:
    weights = (
        np.random.default_rng(1).normal(size=quality_rules.BUCKETS).astype(np.float32)
    )
    texts = TextBuffer.of(strings)
    return quality_rules.NgramQualityModel(weights, 1.0, 0.0).probabilities(
        texts, TokenizedTexts.of(texts)
    )


pytestmark = pytest.mark.parametrize("scores", [language_scores, wording_scores])


@pytest.mark.parametrize("stretch", [1, 7, 1_000])
def test_scores_are_independent_of_chunk_boundaries(monkeypatch, scores, stretch):
    strings = pa.array([*EDGE_CASE_TEXTS, generate_text(1, 50), ""]).fill_null("")
    expected = scores(strings)
    monkeypatch.setattr(hashing, "STRETCH_BYTES", stretch)
    assert scores(strings) == pytest.approx(expected, rel=1e-9)


def test_peak_memory_is_a_small_multiple_of_input_size(scores):
    strings = pa.array([generate_text(1, 10_000) * 150])
    tracemalloc.start()
    try:
        scores(strings)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 15 * strings.nbytes
