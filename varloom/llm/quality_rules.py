"""Quality rules: length and repetition heuristics, followed by an n-gram classifier.

The classifier is a logistic regression on hashed word and byte n-grams. Its margins are calibrated
to probabilities on held-out rows (Platt, "Probabilistic outputs for support vector machines",
1999), so a threshold has the same meaning for every corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.llm.frames import null_to_empty, with_text_udf_columns
from varloom.llm.hashing import iter_byte_ngram_chunks, hash_word_ngrams, hash_words
from varloom.llm.linear import SparseRows, fit_linear, logistic_loss, minimize, sigmoid
from varloom.llm.sampling import (
    sample_by_label,
    take_within_budget,
    compute_population_weights,
    select_quality_labels,
)
from varloom.llm.signals import compute_base_counts
from varloom.llm.texts import (
    TextBuffer,
    TokenizedTexts,
    offsets_to_segment_ids,
    iter_row_slices,
    count_values,
)

WORD_NGRAM_WIDTHS = (1, 2)
BYTE_NGRAM_WIDTHS = (2, 3)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
L2_PENALTY = 0.01

# Every Nth sampled row is held out from training and used for calibration.
CALIBRATION_STRIDE = 4

_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, probability double"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 50
    max_repeated_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramQualityModel:
    """Per-bucket weights, plus the Platt scaling parameters that map a margin to log-odds."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probabilities(self, texts: TextBuffer, words: TokenizedTexts) -> np.ndarray:
        return sigmoid(
            self.slope * _extract_features(texts, words).dot(self.weights)
            + self.intercept
        )


def fit_wording_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 3_000,
    bytes_per_label: int = 8 << 20,
) -> NgramQualityModel:
    """Fit an n-gram classifier for ``labels.quality`` on a bounded sample of full texts.

    For each label, rows are sampled by a hash of ``doc_id`` until ``rows_per_label`` or
    ``bytes_per_label`` is reached. Calibration reweights them to the overall label distribution.
    Labels that are null, not 0 or 1, or have no matching document are ignored. With one class the
    model predicts the smoothed class prior, and with none it predicts 0.5.
    """
    sample, label_counts = sample_by_label(
        docs, select_quality_labels(labels), rows_per_label
    )
    sample = sample.withColumn("text", null_to_empty("text"))
    rows = take_within_budget(
        sample, bytes_per_label, F.octet_length("text") + 1
    ).toArrow()
    rows = rows.sort_by([("label", "ascending"), ("lot", "ascending")])
    targets = rows["label"].to_numpy()
    strings = rows["text"].combine_chunks()
    n_neg, n_pos = np.bincount(targets, minlength=2)
    if not (n_neg and n_pos):
        return NgramQualityModel(
            np.zeros(BUCKETS, np.float32), 1.0, np.log((n_pos + 1) / (n_neg + 1))
        )

    held_out = np.arange(len(rows)) % CALIBRATION_STRIDE == 0
    if min(n_neg, n_pos) < CALIBRATION_STRIDE:
        held_out[:] = False
    signs = 2 * targets[~held_out] - 1
    weights = fit_linear(
        _blocks(strings.filter(~held_out)), signs, BUCKETS, logistic_loss, L2_PENALTY
    )
    if not held_out.any():
        return NgramQualityModel(weights, 1.0, 0.0)
    margins = np.concatenate(
        [block.dot(weights) for block in _blocks(strings.filter(held_out))]
    )
    platt_params = calibrate(
        margins,
        targets[held_out],
        compute_population_weights(targets[held_out], label_counts),
    )
    return NgramQualityModel(weights, *platt_params)


def apply_quality_rules(
    docs: DataFrame,
    model: NgramQualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags, computed from each row's full ``text``.

    - ``n_words``, ``word_chars``: number of words (split on ASCII whitespace) and their code points.
    - ``n_symbols``: number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a word trigram that repeats within the text.
    - ``base_failed``: the text has too few words, or too many repeated words.
    - ``kept``: the base rules pass and ``probability`` (of label 1) meets its threshold.

    Null text is treated as empty, and therefore fails. Thresholds are inclusive. All rows are
    returned, including duplicates; existing columns with these names are overwritten.
    """

    def evaluate_batch(strings: pa.Array) -> dict[str, np.ndarray]:
        texts = TextBuffer.of(strings)
        words = TokenizedTexts.of(texts)
        counts = compute_base_counts(texts, words)
        repetitive = (
            100 * counts["n_repeat_words"]
            > thresholds.max_repeated_percent * words.counts
        )
        base_failed = (words.counts < thresholds.min_words) | repetitive
        probabilities = model.probabilities(texts, words)
        passed = ~base_failed & (probabilities >= thresholds.min_probability)
        return {
            **counts,
            "base_failed": base_failed,
            "kept": passed,
            "probability": probabilities,
        }

    return with_text_udf_columns(docs, evaluate_batch, _RESULT_SCHEMA)


def calibrate(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to margins and 0/1 labels, and return the sigmoid's slope and intercept.

    Targets are smoothed away from 0 and 1 so the slope stays finite for separable margins.
    """
    n_neg, n_pos = np.bincount(labels, minlength=2)
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ params
        loss = weights @ (np.logaddexp(0, logits) - targets * logits)
        return loss, (weights * (sigmoid(logits) - targets)) @ inputs

    slope, intercept = minimize(objective, np.array([1.0, 0.0]), tolerance=1e-9)
    return float(slope), float(intercept)


def _blocks(strings: pa.Array) -> list[SparseRows]:
    buffers = (
        TextBuffer.of(strings[row_slice]) for row_slice in iter_row_slices(strings)
    )
    return [_extract_features(texts, TokenizedTexts.of(texts)) for texts in buffers]


def _extract_features(texts: TextBuffer, words: TokenizedTexts) -> SparseRows:
    """Return hashed n-gram features with sublinear term frequency, ``1 + floor(log2(count))``."""
    hashes = hash_words(words)
    shift = np.uint64(64 - BUCKET_BITS)
    word_ngrams = (
        hash_word_ngrams(hashes, words.offsets, width) >> shift
        for width in WORD_NGRAM_WIDTHS
    )
    chunks = chain(
        ((ngrams.view(np.int64)[:, None], words.offsets) for ngrams in word_ngrams),
        iter_byte_ngram_chunks(texts, BYTE_NGRAM_WIDTHS, BUCKET_BITS),
    )
    keys, counts = count_values(
        offsets_to_segment_ids(offsets)[:, None] << BUCKET_BITS | ngrams
        for ngrams, offsets in chunks
    )
    keys = np.repeat(keys, np.frexp(counts)[1])
    offsets = np.searchsorted(keys, np.arange(len(texts.offsets)) << BUCKET_BITS)
    return SparseRows.normalized((keys & (BUCKETS - 1)).astype(np.int32), offsets)
