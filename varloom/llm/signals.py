"""Text statistics (counts and ratios) used by the quality filters."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varloom.llm.texts import (
    TextBuffer,
    TokenizedTexts,
    mark_window_coverage,
    is_word_byte,
    offsets_to_segment_ids,
    reduce_segments,
    count_remaining_in_segment,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 3

# Byte categories whose fraction of a text is reported as a signal. Unlisted bytes count as "other".
BYTE_KINDS = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "non_ascii": "".join(map(chr, range(0x80, 0x100))),
    "digit": string.digits,
    "space": " \t\v\f\r",
    "line_break": "\n",
    "full_stop": ".",
    "comma": ",;:",
    "exclamation": "!?",
    "symbol": SYMBOLS,
}
_KIND_INDEX = {name: index for index, name in enumerate([*BYTE_KINDS, "other"])}
_KIND_OF_BYTE = bytes(
    next(
        (_KIND_INDEX[name] for name, chars in BYTE_KINDS.items() if chr(b) in chars),
        _KIND_INDEX["other"],
    )
    for b in range(256)
)
_LETTER_KINDS = [
    _KIND_INDEX["lower_case"],
    _KIND_INDEX["upper_case"],
    _KIND_INDEX["non_ascii"],
]


def compute_base_counts(
    texts: TextBuffer, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Count each text's words, word code points, symbols, duplicate lines and repeated words."""
    is_char_start = (texts.data & 0xC0) != 0x80
    is_symbol = texts.translated(_KIND_OF_BYTE).data == _KIND_INDEX["symbol"]
    return {
        "n_words": words.counts,
        "word_chars": reduce_segments(
            is_word_byte(texts.data) & is_char_start, texts.offsets
        ),
        "n_symbols": reduce_segments(is_symbol, texts.offsets),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def compute_text_signals(
    texts: TextBuffer, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Return per-text quality signals by name. Ratios with a zero denominator are 0."""
    counts = compute_base_counts(texts, words)
    kinds = texts.translated(_KIND_OF_BYTE).data
    bin_ids = offsets_to_segment_ids(texts.offsets) * len(_KIND_INDEX) + kinds
    kind_counts = np.bincount(
        bin_ids, minlength=len(words.counts) * len(_KIND_INDEX)
    ).reshape(-1, len(_KIND_INDEX))
    n_lines = kind_counts[:, _KIND_INDEX["line_break"]] + 1
    n_words = np.maximum(words.counts, 1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return reduce_segments(values, words.offsets, dtype=float) / n_words

    vocab_kinds = TextBuffer.of(words.vocabulary).translated(_KIND_OF_BYTE)
    is_letter = np.isin(vocab_kinds.data, _LETTER_KINDS)
    word_lengths = vocab_kinds.lengths[words.ids]
    doc_word_ids = _factorize_pairs(offsets_to_segment_ids(words.offsets), words.ids)
    term_freqs = np.bincount(doc_word_ids)[doc_word_ids]
    return {
        **{
            f"{n}_share": kind_counts[:, k] / np.maximum(texts.lengths, 1)
            for n, k in _KIND_INDEX.items()
        },
        "n_words": words.counts,
        "words_per_line": words.counts / n_lines,
        "duplicate_line_share": counts["n_dup_lines"] / n_lines,
        "mean_word_length": counts["word_chars"] / n_words,
        "longest_word": reduce_segments(word_lengths, words.offsets, np.maximum),
        "symbols_per_word": counts["n_symbols"] / n_words,
        "short_word_share": mean_over_words(word_lengths <= 3),
        "letterless_word_share": mean_over_words(
            reduce_segments(is_letter, vocab_kinds.offsets)[words.ids] == 0
        ),
        "bare_word_share": mean_over_words(
            is_letter[vocab_kinds.offsets[1:] - 1][words.ids]
        ),
        "capitalized_word_share": mean_over_words(
            vocab_kinds.data[vocab_kinds.offsets[:-1]][words.ids]
            == _KIND_INDEX["upper_case"]
        ),
        "distinct_word_share": mean_over_words(1 / term_freqs),
        "top_word_share": reduce_segments(term_freqs - 1, words.offsets, np.maximum)
        / n_words,
        "doubled_word_share": mean_over_words(np.diff(doc_word_ids, prepend=-1) == 0),
        "repeated_word_share": counts["n_repeat_words"] / n_words,
    }


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode integer pairs as dense ids, assigned in order of first appearance."""
    pairs = first.astype(np.int64) << 32 | second
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


def _count_duplicate_lines(texts: TextBuffer) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line of the same text."""
    split = pc.split_pattern(texts.to_arrow(), b"\n")
    offsets = split.offsets.to_numpy()
    lines = split.values.dictionary_encode()
    distinct = TextBuffer.of(lines.dictionary)
    ids = lines.indices.to_numpy()
    is_duplicate = reduce_segments(
        is_word_byte(distinct.data), distinct.offsets, np.logical_or, bool
    )[ids]
    is_duplicate[
        np.unique(
            _factorize_pairs(offsets_to_segment_ids(offsets), ids), return_index=True
        )[1]
    ] = False
    return reduce_segments(is_duplicate, offsets)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words covered by an n-gram (n = ``REPEAT_WORDS``) that repeats within its text."""
    starts = np.flatnonzero(count_remaining_in_segment(words.offsets) >= REPEAT_WORDS)
    ngram_ids = offsets_to_segment_ids(words.offsets)[starts]
    for offset in range(REPEAT_WORDS):
        ngram_ids = _factorize_pairs(ngram_ids, words.ids[starts + offset])
    is_repeat_start = np.zeros(len(words.ids), bool)
    is_repeat_start[starts] = np.bincount(ngram_ids)[ngram_ids] > 1
    return reduce_segments(
        mark_window_coverage(is_repeat_start, REPEAT_WORDS), words.offsets
    )
