"""Split texts into passages so that identical substrings across a corpus can be grouped together.

Each sliding window has an anchor (minimizer): the fixed-length substring whose first eight bytes
have the lowest hash. Identical windows have identical anchors. Adjacent windows usually share an
anchor, and a passage is a run of such windows (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
Each window belongs to exactly one passage, so it only needs to be compared within passages that
have the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from varloom.llm.hashing import GOLDEN_64
from varloom.llm.texts import TextBuffer, mark_run_starts

RANKED_BYTES = 8

# Repetitive text keeps one anchor over long runs, so split its passages at about this many bytes.
LONGEST_RUN = 512

# Number of windows processed per chunk, regardless of text length.
_CHUNK_WINDOWS = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def list_passages(chunks: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return ``(key, origin, start, length, anchor, uses, digest)`` per passage, without its bytes.

    Each ``(key, start, data)`` row of ``chunks`` holds bytes of text ``key`` from offset ``start``,
    which becomes the passage's ``origin``. ``anchor`` is the hash of its anchor, and ``digest`` the
    hash of all its bytes. ``uses`` counts anchor occurrences and can exceed 1 in repetitive text.
    """

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = TextBuffer.of(batch["data"])
            origins = batch["start"].to_numpy()
            for rows, starts, ends, anchors, anchor_counts in _iter_passages(
                texts, window, anchor_bytes
            ):
                columns = {
                    "key": batch["key"].take(rows),
                    "origin": origins[rows],
                    "start": (origins[rows] + starts - texts.offsets[rows]).astype(
                        np.int32
                    ),
                    "length": (ends - starts).astype(np.int32),
                    "anchor": anchors,
                    "uses": anchor_counts.astype(np.int32),
                    "digest": _hash_spans(texts, starts, ends, seed=1),
                }
                yield pa.record_batch(columns)

    schema = "key binary, origin int, start int, length int, anchor long, uses int, digest long"
    return chunks.select("key", "start", "data").mapInArrow(extract_passages, schema)


def read_passages(chunks: DataFrame, window: int) -> DataFrame:
    """Return ``(key, start, data, anchor)`` per passage, for an incremental ``SuffixIndex``."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, origins = TextBuffer.of(batch["data"]), batch["start"].to_numpy()
            for rows, starts, ends, anchors, _ in _iter_passages(
                texts, window, window // 2
            ):
                columns = {
                    "key": batch["key"].take(rows),
                    "start": (origins[rows] + starts - texts.offsets[rows]).astype(
                        np.int32
                    ),
                    "data": [
                        texts.data[start:end].tobytes()
                        for start, end in zip(starts, ends)
                    ],
                    "anchor": anchors,
                }
                yield pa.record_batch(columns)

    schema = "key binary, start int, data binary, anchor long"
    return chunks.select("key", "start", "data").mapInArrow(extract_passages, schema)


def _iter_passages(
    texts: TextBuffer, window: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield passage rows, starts, ends, anchor hashes and anchor counts per chunk of windows."""
    n_windows = len(texts.data) - window + 1
    # Windows starting in [offset - window + 1, offset) cross the boundary between two texts.
    boundaries = np.sort(np.concatenate([texts.offsets, texts.offsets - window + 1]))
    for low in range(0, n_windows, _CHUNK_WINDOWS):
        high = min(low + _CHUNK_WINDOWS, n_windows)
        anchor_positions = _find_anchor_positions(
            texts.data[low : high + window - 1], window, anchor_bytes
        )
        is_run_start = mark_run_starts(anchor_positions)
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [low, high]))] - low
        ] = True
        starts = np.flatnonzero(is_run_start) + low
        ends = np.append(starts[1:], high) + window - 1
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        in_bounds = ends <= texts.offsets[rows + 1]
        if not in_bounds.any():
            continue
        rows = rows[in_bounds]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        anchor_starts = anchor_positions[starts - low] + low
        anchors = _hash_spans(texts, anchor_starts, anchor_starts + anchor_bytes)
        # When the anchor spans the whole window, each passage is a single window.
        block_ids = (starts - texts.offsets[rows]) // (
            LONGEST_RUN if anchor_bytes < window else 1
        )
        is_start = (
            mark_run_starts(anchors)
            | mark_run_starts(rows)
            | mark_run_starts(block_ids)
        )
        anchor_counts = np.diff(np.flatnonzero(is_start), append=len(is_start))
        yield rows[is_start], starts[is_start], ends[np.roll(is_start, -1)], anchors[
            is_start
        ], anchor_counts


def _find_anchor_positions(
    data: np.ndarray, window: int, anchor_bytes: int
) -> np.ndarray:
    """Return the anchor's start offset for each window of ``data``, taking the leftmost on ties."""
    n_positions = len(data) - anchor_bytes + 1
    rank_keys = (
        np.ndarray(n_positions, "<u8", data, strides=1) * GOLDEN_64 & ~_POSITION_MASK
    )
    rank_keys |= np.arange(n_positions, dtype=np.uint64)
    n_candidates, span = window - anchor_bytes + 1, 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        rank_keys = np.minimum(rank_keys[:-step], rank_keys[step:])
        span += step
    return (rank_keys & _POSITION_MASK).view(np.int64)


def _hash_spans(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    view = memoryview(texts.data)
    hashes = [
        xxh3_64_intdigest(view[start:end], seed)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)
