"""Word shingling and MinHash keys for tensored LSH banding.

Standard banding computes separate minhashes for each hash table. Tensoring computes a few
half-bands and uses each pair as a table key (Andoni and Indyk, "Efficient algorithms for substring
near neighbor problem", 2006), so hashing cost grows with the square root of the number of tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from varloom.llm.hashing import mix64, hash_word_ngrams, hash_words
from varloom.llm.texts import (
    TextBuffer,
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
    count_remaining_in_segment,
    mark_run_starts,
)

_LOWER_CASE = bytes(range(256)).lower()

PARITY_WORDS = 16


@dataclass(frozen=True)
class LshBanding:
    """Number and size of LSH half-bands. Two sets collide if at least two half-bands match."""

    halves: int
    hashes_per_half: int

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float, hashes_per_half: int = 4
    ) -> LshBanding:
        """Choose the fewest half-bands that miss at most ``miss_rate`` of pairs at the threshold."""
        candidates = (cls(halves, hashes_per_half) for halves in count(2))
        return next(
            banding
            for banding in candidates
            if banding.miss_rate(threshold) <= miss_rate
        )

    @property
    def tables(self) -> int:
        return self.halves * (self.halves - 1) // 2

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no table key."""
        p_match = similarity**self.hashes_per_half
        return (1 - p_match) ** (self.halves - 1) * (
            1 - p_match + self.halves * p_match
        )

    def half_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of half-band hashes per set, each seeded by its half-band index."""
        seeds = mix64(
            np.arange(1, self.halves * self.hashes_per_half + 1, dtype=np.uint64)
        )
        masks = (seeds >> np.uint64(32)).astype(np.uint32)
        factors = seeds.astype(np.uint32) | 1
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        keys = np.tile(seeds[: self.halves], (len(offsets) - 1, 1))
        for hash_index, (mask, factor) in enumerate(zip(masks, factors)):
            np.multiply(
                np.bitwise_xor(values, mask, out=permuted), factor, out=permuted
            )
            half_band = keys[:, hash_index % self.halves]
            half_band[:] = mix64(
                half_band + reduce_segments(permuted, offsets, np.minimum, np.uint32)
            )
        return keys.view(np.int64)


def compute_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap of ``PARITY_WORDS`` 64-bit words per set, toggling one bit per shingle.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    bitmaps = np.zeros((len(offsets) - 1, PARITY_WORDS), np.int64)
    word_indices = (
        offsets_to_segment_ids(offsets) * PARITY_WORDS + (shingles >> 6) % PARITY_WORDS
    )
    np.bitwise_xor.at(bitmaps.ravel(), word_indices, 1 << (shingles & 63))
    return bitmaps


def build_shingle_sets(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or none
    if it has no words.
    """
    words = TokenizedTexts.of(TextBuffer.of(strings).translated(_LOWER_CASE))
    is_shingle_start = count_remaining_in_segment(words.offsets) >= width
    is_shingle_start[words.offsets[:-1][words.counts > 0]] = True
    shingles = hash_word_ngrams(hash_words(words), words.offsets, width)[
        is_shingle_start
    ].view(np.int64)
    offsets = lengths_to_offsets(reduce_segments(is_shingle_start, words.offsets))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = mark_run_starts(shingles)
    is_distinct[offsets[:-1][words.counts > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(
        reduce_segments(is_distinct, offsets)
    )
