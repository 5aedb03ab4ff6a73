"""An interpretable quality classifier: an additive model over text signals.

Most signals are structural (see ``signals``). Two are lexical: how frequent a text's words are in
high-quality texts, and how much more frequent they are there than in low-quality texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.llm.additive import AdditiveModel, fit_additive
from varloom.llm.frames import StagingTables, with_text_udf_columns
from varloom.llm.hashing import hash_words
from varloom.llm.sampling import (
    sample_by_label,
    compute_population_weights,
    select_quality_labels,
)
from varloom.llm.signals import compute_text_signals
from varloom.llm.texts import (
    TextBuffer,
    TokenizedTexts,
    offsets_to_segment_ids,
    reduce_segments,
)

WORD_HASH_BUCKETS = 1 << 16

# Lexical signals for the training sample are computed out of fold to prevent label leakage.
FOLDS = 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. ``lexicon[label]`` is each word bucket's log relative document frequency."""

    lexicon: np.ndarray
    tables: AdditiveModel

    def probabilities(self, strings: pa.Array) -> np.ndarray:
        signals = _compute_signals(strings, self.lexicon)
        return self.tables.probabilities(np.column_stack(list(signals.values())))


def signal_names() -> list[str]:
    """Return the additive model's feature names, ordered by feature index."""
    return list(_compute_signals(pa.array([""]), np.zeros((2, WORD_HASH_BUCKETS))))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 10_000,
    rounds: int = 60,
    n_pairs: int = 8,
) -> QualityModel:
    """Fit a classifier for ``labels.quality`` on up to ``rows_per_label`` full texts per class.

    Rows are sampled by a hash of ``doc_id`` and reweighted to the overall label distribution.
    Signals are computed on the executors, so no text is collected to the driver. Labels that are
    null, not 0 or 1, or have no matching document are ignored. With fewer than two classes, the
    model predicts a constant.
    """
    sample, label_counts = sample_by_label(
        docs, select_quality_labels(labels), rows_per_label
    )
    schema = ", ".join(f"{name} double" for name in signal_names())
    with StagingTables() as staging:
        sample = sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)))
        sample = staging.store(sample, "sample")
        lexicons = _build_out_of_fold_lexicons(sample)
        fold_signals = (
            with_text_udf_columns(
                sample.where(f"fold = {fold}"),
                partial(_compute_signals, lexicon=lexicon),
                schema,
            )
            for fold, lexicon in enumerate(lexicons)
        )
        rows = reduce(DataFrame.union, fold_signals).drop("text").toArrow()
    rows = rows.sort_by([("label", "ascending"), ("lot", "ascending")])
    targets = rows["label"].to_numpy()
    features = np.column_stack([rows[name].to_numpy() for name in signal_names()])
    additive = fit_additive(
        features,
        targets,
        compute_population_weights(targets, label_counts),
        rounds,
        n_pairs,
    )
    return QualityModel(lexicons.mean(axis=0), additive)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= 0.5``.

    The full ``text`` is scored, with null treated as empty. All rows are returned, including
    duplicates; existing columns with these two names are overwritten.
    """

    def score_batch(strings: pa.Array) -> dict[str, np.ndarray]:
        scores = model.probabilities(strings)
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_text_udf_columns(docs, score_batch, "score double, predicted int")


def _compute_signals(strings: pa.Array, lexicon: np.ndarray) -> dict[str, np.ndarray]:
    texts = TextBuffer.of(strings)
    words = TokenizedTexts.of(texts)
    neg_log_freq, pos_log_freq = (
        reduce_segments(log_freqs, words.offsets, dtype=float)
        / np.maximum(words.counts, 1)
        for log_freqs in lexicon[:, _hash_word_buckets(words)]
    )
    return compute_text_signals(texts, words) | {
        "word_commonness": pos_log_freq,
        "word_odds": pos_log_freq - neg_log_freq,
    }


def _hash_word_buckets(words: TokenizedTexts) -> np.ndarray:
    return (hash_words(words) % WORD_HASH_BUCKETS).astype(np.int64)


def _build_out_of_fold_lexicons(sample: DataFrame) -> np.ndarray:
    def get_distinct_buckets(strings: pa.Array) -> dict[str, pa.Array]:
        words = TokenizedTexts.of(TextBuffer.of(strings))
        keys = np.unique(
            offsets_to_segment_ids(words.offsets) * WORD_HASH_BUCKETS
            + _hash_word_buckets(words)
        )
        offsets = np.searchsorted(
            keys, np.arange(len(words.offsets)) * WORD_HASH_BUCKETS
        )
        return {"buckets": pa.ListArray.from_arrays(offsets, keys % WORD_HASH_BUCKETS)}

    # Append a sentinel bucket to every text so the same aggregation also counts documents.
    bucket = F.explode(
        F.array_append("buckets", F.lit(WORD_HASH_BUCKETS).cast("long"))
    ).alias("bucket")
    doc_buckets = with_text_udf_columns(
        sample, get_distinct_buckets, "buckets array<long>"
    )
    bucket_counts = (
        doc_buckets.select("fold", "label", bucket)
        .groupBy("fold", "label", "bucket")
        .count()
    )
    *indices, counts = (column.to_numpy() for column in bucket_counts.toArrow().columns)
    doc_freqs = np.zeros((FOLDS, 2, WORD_HASH_BUCKETS + 1))
    doc_freqs[tuple(indices)] = counts
    out_of_fold_freqs = doc_freqs.sum(axis=0) - doc_freqs
    n_docs = np.maximum(out_of_fold_freqs[..., -1:], 1)
    # Use the same smoothing term for both labels so unseen words don't favour the minority class.
    smoothing = 1 / n_docs.min(axis=1, keepdims=True)
    return np.log(out_of_fold_freqs[..., :-1] / n_docs + smoothing).astype(np.float32)
