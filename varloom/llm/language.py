"""Two-stage language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) over hashed byte
n-grams. An SVM trained on just two related languages can focus its weights on their differences,
and the second stage only evaluates the SVMs of the predicted family.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.llm.frames import StagingTables, with_text_udf_columns
from varloom.llm.hashing import iter_byte_ngram_chunks, hash_byte_ngrams
from varloom.llm.linear import SparseRows, fit_linear, sigmoid, squared_hinge
from varloom.llm.sampling import sample_by_label, take_within_budget
from varloom.llm.texts import (
    TextBuffer,
    lengths_to_offsets,
    reduce_segments,
    iter_row_slices,
)
from varloom.operators.names import create_local_df

UNDETERMINED = "und"

NGRAM_WIDTHS = (2, 3, 4)
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
L2_PENALTY = 2.0

# Train on snippets of a few words, because short texts are the hardest to classify.
_SNIPPET_PATTERN = r"(?s)\S.{0,23}\S{0,24}"

# Scales a margin to log-odds, so that a text exactly on an SVM's margin scores 0.95.
_MARGIN_SLOPE = 3.0

_LETTERS_ONLY = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))

# One class of a binary SVM: either a whole family or a single language.
LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Language families, pairwise SVM weights and a mask of the n-gram buckets seen in training."""

    families: Sequence[LanguageGroup]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]
    seen: np.ndarray

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            normalized = _normalize_texts(texts)
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            family_ids, confidence = self._vote(self.families, normalized)
            confidence *= _sum_ngram_weights(normalized, [self.seen])[
                0
            ] / _count_ngrams(normalized)
            for family_id, family in enumerate(self.families):
                in_family = has_letters & (family_ids == family_id)
                lang_ids, lang_confidence = self._vote(
                    _singleton_groups(family), normalized.select(in_family)
                )
                languages[in_family] = np.array(family, object)[lang_ids]
                scores[in_family] = confidence[in_family] * lang_confidence
        return {"lang_pred": languages, "score": scores}

    def _vote(
        self, classes: Sequence[LanguageGroup], texts: TextBuffer
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-voted class index and a confidence based on its lowest margin."""
        sums = _sum_ngram_weights(
            texts, [self.machines[pair] for pair in combinations(classes, 2)]
        )
        margins = np.full((len(texts.lengths), len(classes), len(classes)), np.inf)
        first, second = np.triu_indices(len(classes), 1)
        margins[:, first, second] = (sums / np.sqrt(_count_ngrams(texts))).T
        margins[:, second, first] = -margins[:, first, second]
        confidence = sigmoid(_MARGIN_SLOPE * margins.min(axis=2))
        predictions = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return predictions, confidence[np.arange(len(predictions)), predictions]


def fit_language_model(
    docs_df: DataFrame,
    families: Mapping[str, str] | None = None,
    rows_per_language: int = 2_000,
    snippets_per_language: int = 12_000,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` of a bounded document sample.

    Up to ``rows_per_language`` documents per language are sampled by a hash of ``doc_id``. Their
    full texts are split into snippets of at most 48 characters, of which ``snippets_per_language``
    are used. Rows with a null ID, text or language are ignored.

    ``families`` maps languages to family names; an unmapped language forms its own family. If it is
    omitted, the n languages are clustered by n-gram similarity into about sqrt(n) families.
    """
    labels_df = docs_df.select("doc_id", F.col("lang").alias("label"))
    sample_df, _ = sample_by_label(docs_df, labels_df, rows_per_language)
    snippet = F.explode(F.regexp_extract_all("text", F.lit(_SNIPPET_PATTERN), 0))
    snippets = sample_df.select("label", snippet.alias("text")).where(
        F.col("text").rlike(r"\p{L}")
    )
    snippets = snippets.distinct().withColumn("lot", F.xxhash64("text"))
    with StagingTables() as staging:
        snippets = staging.store(
            take_within_budget(snippets, snippets_per_language), "snippets"
        )
        profiles = _compute_group_vectors(snippets, "label", _build_ngram_profile)
        groups = (
            _cluster_languages(profiles)
            if families is None
            else _group_by_family(profiles, families)
        )
        class_pairs = [
            pair
            for classes in (groups, *map(_singleton_groups, groups))
            for pair in combinations(classes, 2)
        ]
        seen = sum(profiles.values(), np.zeros(BUCKETS)) > 0
        return LanguageModel(groups, _fit_pairwise_svms(snippets, class_pairs), seen)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, predicted from each row's full ``text`` only.

    The score ranges from 0 to 1 and is low if either vote was close or the text's n-grams were not
    seen in training. Null texts and texts without letters get ``und`` and 0, as do all texts if the
    model has no languages. Ties go to the name that sorts first. All rows are returned, including
    duplicates. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    return with_text_udf_columns(
        docs_df, model.predict, "lang_pred string, score double"
    )


def _normalize_texts(texts: pa.Array) -> TextBuffer:
    """Lowercase each text and reduce it to words separated and surrounded by single spaces."""
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    buffer = TextBuffer.of(padded).translated(_LETTERS_ONLY)
    is_letter = buffer.data != 0x20
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[buffer.offsets[:-1]] = True
    lengths = [
        np.count_nonzero(keep_mask[start:end])
        for start, end in pairwise(buffer.offsets.tolist())
    ]
    return TextBuffer(buffer.data[keep_mask], lengths_to_offsets(lengths))


def _extract_features(texts: pa.Array) -> SparseRows:
    normalized = _normalize_texts(texts)
    buckets = hash_byte_ngrams(normalized, NGRAM_WIDTHS, BUCKET_BITS)
    return SparseRows.normalized(
        buckets.ravel(), normalized.offsets * len(NGRAM_WIDTHS)
    )


def _count_ngrams(texts: TextBuffer) -> np.ndarray:
    return texts.lengths * len(NGRAM_WIDTHS)


def _sum_ngram_weights(
    texts: TextBuffer, weight_vectors: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum each weight vector over the n-grams of each text."""
    sums = np.zeros((len(weight_vectors), len(texts.lengths)))
    for buckets, offsets in iter_byte_ngram_chunks(texts, NGRAM_WIDTHS, BUCKET_BITS):
        for total, weights in zip(sums, weight_vectors):
            ngram_weights = weights.take(buckets.ravel())
            total += reduce_segments(
                ngram_weights, offsets * len(NGRAM_WIDTHS), dtype=float
            )
    return sums


def _singleton_groups(family: LanguageGroup) -> list[LanguageGroup]:
    return [(language,) for language in family]


def _compute_group_vectors(snippets: DataFrame, group_col: str, vector_fn) -> dict:
    """Compute one vector per group of snippets on the executors and collect the results."""

    def compute_vector(group: pa.Table) -> pa.Table:
        vector = vector_fn(
            group.sort_by([("label", "ascending"), ("text", "ascending")])
        )
        return pa.table(
            {
                group_col: group[group_col][:1],
                "vector": [vector.astype(np.float32).tobytes()],
            }
        )

    schema = f"{group_col} {dict(snippets.dtypes)[group_col]}, vector binary"
    rows = snippets.groupBy(group_col).applyInArrow(compute_vector, schema).collect()
    return {key: np.frombuffer(vector, np.float32) for key, vector in sorted(rows)}


def _build_ngram_profile(snippets: pa.Table) -> np.ndarray:
    """Return square-root n-gram frequencies. Two profiles' dot product is their similarity."""
    counts = np.bincount(
        _extract_features(snippets["text"].combine_chunks()).columns, minlength=BUCKETS
    )
    return np.sqrt(counts / counts.sum())


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, str]
) -> list[LanguageGroup]:
    groups: dict = {}
    for language in languages:
        groups.setdefault(families.get(language, (language,)), []).append(language)
    return sorted(map(tuple, groups.values()))


def _cluster_languages(profiles: Mapping[str, np.ndarray]) -> list[LanguageGroup]:
    """Cluster language profiles using Ward's method, which favours evenly sized families."""
    centroids = {(language,): profile for language, profile in profiles.items()}

    def compute_merge_cost(first: LanguageGroup, second: LanguageGroup) -> float:
        diff = centroids[first] - centroids[second]
        return len(first) * len(second) / len(first + second) * float(diff @ diff)

    costs = {pair: compute_merge_cost(*pair) for pair in combinations(centroids, 2)}
    while len(centroids) > math.ceil(math.sqrt(len(profiles))):
        best_pair = min(costs, key=costs.get)
        family = tuple(sorted(best_pair[0] + best_pair[1]))
        centroids[family] = sum(
            len(cluster) * centroids.pop(cluster) for cluster in best_pair
        ) / len(family)
        costs = {
            pair: cost for pair, cost in costs.items() if not set(pair) & set(best_pair)
        }
        costs |= {
            (other, family): compute_merge_cost(other, family)
            for other in centroids
            if other != family
        }
    return sorted(centroids)


def _fit_pairwise_svms(
    snippets: DataFrame, class_pairs: Sequence[tuple[LanguageGroup, LanguageGroup]]
) -> dict[tuple[LanguageGroup, LanguageGroup], np.ndarray]:
    def fit_svm(examples: pa.Table) -> np.ndarray:
        texts = examples["text"].combine_chunks()
        blocks = [
            _extract_features(texts[row_slice]) for row_slice in iter_row_slices(texts)
        ]
        return fit_linear(
            blocks, examples["sign"].to_numpy(), BUCKETS, squared_hinge, L2_PENALTY
        )

    pair_labels = (
        (pair_id, language, sign)
        for pair_id, pair in enumerate(class_pairs)
        for group, sign in zip(pair, (1, -1))
        for language in group
    )
    pair_labels = create_local_df(
        snippets.sparkSession, pair_labels, "duel int, label string, sign int"
    )
    weights_by_pair = _compute_group_vectors(
        snippets.join(F.broadcast(pair_labels), "label"), "duel", fit_svm
    )
    return {
        class_pairs[pair_id]: weights for pair_id, weights in weights_by_pair.items()
    }
