"""Flat-array representations of text batches for vectorized processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text that a task processes at once. Bounds the size of temporary arrays.
SLICE_BYTES = 1 << 19


class TextBuffer(NamedTuple):
    """Concatenated byte strings: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBuffer:
        """Build a buffer from Arrow strings, treating nulls as empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def select(self, mask: np.ndarray) -> TextBuffer:
        return TextBuffer(
            self.data[np.repeat(mask, self.lengths)],
            lengths_to_offsets(self.lengths[mask]),
        )

    def translated(self, table: bytes) -> TextBuffer:
        """Return the texts with each byte mapped through a 256-entry lookup table."""
        return TextBuffer(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )


class TokenizedTexts(NamedTuple):
    """Words encoded as vocabulary indices, with ``offsets`` marking the boundaries between texts.

    A word is a maximal run of bytes other than ASCII whitespace (0x20 and 0x09 to 0x0D).
    """

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: TextBuffer) -> TokenizedTexts:
        in_word = is_word_byte(texts.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = (
            TextBuffer(texts.data[in_word], lengths_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(words.indices.to_numpy(), offsets, words.dictionary)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def iter_row_slices(
    strings: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of about ``slice_bytes`` each, without splitting any text."""
    lengths = pc.binary_length(strings).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // slice_bytes)) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(strings)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_remaining_in_segment(offsets: np.ndarray) -> np.ndarray:
    """Count the elements from each position to the end of its segment, inclusive."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def reduce_segments(
    values: np.ndarray,
    offsets: np.ndarray,
    reducer: np.ufunc = np.add,
    dtype: type = np.int64,
) -> np.ndarray:
    """Aggregate each segment with ``reducer`` (sum by default), returning 0 for empty segments."""
    non_empty = offsets[:-1] < offsets[1:]
    results = np.zeros(len(non_empty), dtype)
    results[non_empty] = reducer.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return results


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def count_values(arrays: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of one or more arrays, and their total counts."""

    def merge_counts(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
        values, counts = map(np.concatenate, zip(left, right))
        order = np.argsort(values, kind="stable")
        run_starts = np.flatnonzero(mark_run_starts(values[order]))
        return values[order[run_starts]], np.add.reduceat(counts[order], run_starts)

    return reduce(
        merge_counts, (np.unique(array, return_counts=True) for array in arrays)
    )


def mark_window_coverage(start_mask: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the elements covered by windows of ``width`` starting at ``start_mask``."""
    n_started = np.cumsum(start_mask, dtype=np.int64)
    return (
        n_started
        > np.concatenate([np.zeros(width, np.int64), n_started])[: len(n_started)]
    )
