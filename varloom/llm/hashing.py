"""Word and byte n-gram hashing that is deterministic across machines."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from varloom.llm.texts import (
    SLICE_BYTES,
    TextBuffer,
    TokenizedTexts,
    count_remaining_in_segment,
)

# Fibonacci hashing multipliers: the odd integers nearest to 2**64 and 2**32 over the golden ratio.
GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_32 = np.uint32(0x9E3779B9)

# Chunk size for n-gram hashing, which bounds memory use regardless of text length.
STRETCH_BYTES = 2 * SLICE_BYTES


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects every output bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * GOLDEN_64
    return values ^ (values >> np.uint64(32))


def hash_words(words: TokenizedTexts) -> np.ndarray:
    vocab_hashes = map(
        xxh3_64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(vocab_hashes, np.uint64, len(words.vocabulary))[words.ids]


def hash_word_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Hash the ``width``-word n-gram starting at each word, truncated at the end of its text."""
    remaining = count_remaining_in_segment(offsets)
    ngram_hashes = word_hashes
    for shift in range(1, width):
        ngram_hashes = mix64(ngram_hashes) + np.roll(word_hashes, -shift) * (
            remaining > shift
        )
    return mix64(ngram_hashes)


def hash_byte_ngrams(texts: TextBuffer, widths: Sequence[int], bits: int) -> np.ndarray:
    """Return the hash bucket of the n-gram starting at each byte, for each width (at most 4).

    N-grams that extend past the end of their text are zero-padded.
    """
    padded = np.concatenate([texts.data, np.zeros(4, np.uint8)])
    windows = np.ndarray(len(texts.data), "<u4", padded, strides=1).copy()
    for remaining in (1, 2, 3):
        windows[
            texts.offsets[1:][texts.lengths >= remaining] - remaining
        ] &= _low_bytes_mask(remaining)
    buckets = np.empty((len(windows), len(widths)), np.int32)
    for column, width in enumerate(widths):
        buckets[:, column] = (
            (windows & _low_bytes_mask(width)) * GOLDEN_32
        ) >> np.uint32(32 - bits)
    return buckets


def iter_byte_ngram_chunks(
    texts: TextBuffer, widths: Sequence[int], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the rows of ``hash_byte_ngrams`` in chunks, with the text offsets within each chunk."""
    for start in range(0, len(texts.data), STRETCH_BYTES):
        offsets = texts.offsets - start
        read_size = STRETCH_BYTES + max(widths) - 1
        buckets = hash_byte_ngrams(
            TextBuffer(texts.data[start:][:read_size], offsets.clip(0, read_size)),
            widths,
            bits,
        )
        yield buckets[:STRETCH_BYTES], offsets.clip(0, STRETCH_BYTES)


def _low_bytes_mask(count: int) -> np.uint32:
    return np.uint32(256**count - 1)
