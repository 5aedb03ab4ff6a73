"""Count the distinct pages of a host that contain each token n-gram, across all the host's shards.

Most n-grams occur in only one shard, where the local count is already final. Each shard therefore
first sends only a sketch: the *cell* (hash range) of each n-gram, at about 12 bits per n-gram. Equal
n-grams map to the same cell. Full 64-bit hashes and counts are then sent only for cells that appear
in several shards.

All data is sorted by hash and packed into one row per bucket. Responses use the same order, so they
do not need to include the n-gram hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from varloom.llm.ascending import pack_ascending, unpack_ascending
from varloom.llm.hashing import mix64
from varloom.llm.texts import lengths_to_offsets, mark_run_starts

# Duplicates of a page are colocated in one shard (the ``share`` column), so shard counts are
# additive. A hot page with too many duplicates for one shard is identified by ``crowd`` and gets
# dedicated shards, which together count as one page.
SHARD_KEY = ["host", "crowd", "share"]
_BUCKET_KEY_SCHEMA = "host string, crowd string, share long, bucket long"
SKETCH_SCHEMA = f"{_BUCKET_KEY_SCHEMA}, cells binary"
COUNTS_SCHEMA = f"{_BUCKET_KEY_SCHEMA}, runs binary, counts binary"
RESPONSE_SCHEMA = f"{_BUCKET_KEY_SCHEMA}, answer binary"

# Sketch cells per byte of a host's pages; enough to make n-gram collisions rare for prose.
CELLS_PER_BYTE = 6

# A bucket is a range of cells covering the n-grams of about this many bytes of a host's pages.
BUCKET_BYTES = 4 << 20

# Sentinel for positions too close to the end of a page to start an n-gram. Every page contains it,
# so its count equals the page count.
PAGE_END = 0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def hash_ngrams(
    streams: Sequence[bytes], offsets: np.ndarray, width: int
) -> np.ndarray:
    """Hash the n-gram starting at each token of the space-delimited token streams."""
    token_hashes = _hash_tokens(b" ".join([*streams, b""]))
    hashes = token_hashes.copy()
    for step in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes[:-step] += token_hashes[step:]
    return mask_page_boundaries(hashes, offsets, width)


def mask_page_boundaries(
    ngrams: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Replace n-grams that include a page's terminator token with ``PAGE_END``, in place."""
    for distance in range(1, width + 1):
        ngrams[np.maximum(offsets[1:] - distance, offsets[:-1])] = PAGE_END
    return ngrams


def count_distinct_pages(
    ngram_ids: np.ndarray, page_ids: np.ndarray, n_ngrams: int
) -> np.ndarray:
    """Count the distinct page ids for each n-gram id."""
    pairs = ngram_ids << 32 | page_ids
    pairs.sort()
    return np.bincount(pairs[mark_run_starts(pairs)] >> 32, minlength=n_ngrams)


def build_sketch_rows(shard: Mapping, hashes: np.ndarray) -> pa.Table:
    """Build ``SKETCH_SCHEMA`` rows from a shard's sorted, distinct n-gram hashes."""
    cells = _hashes_to_cells(shard, hashes)
    return _rows(
        shard, cells, cells=lambda bucket_slice: pack_ascending(cells[bucket_slice])
    )


def build_count_rows(
    shard: Mapping, hashes: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build ``COUNTS_SCHEMA`` rows from a shard's sorted, distinct n-gram hashes and their counts."""
    return _rows(
        shard,
        _hashes_to_cells(shard, hashes),
        runs=lambda bucket_slice: pack_ascending(hashes[bucket_slice]),
        counts=lambda bucket_slice: _pack_counts(counts[bucket_slice]),
    )


def find_shared_cells(sketches: DataFrame, n_partitions: int) -> DataFrame:
    """For each ``SKETCH_SCHEMA`` row, find the cells that also occur in another shard of its host."""
    return _apply_per_bucket(sketches, _find_shared_in_bucket, n_partitions)


def aggregate_host_counts(counts: DataFrame, n_partitions: int) -> DataFrame:
    """For each ``COUNTS_SCHEMA`` row, return the host-wide counts of its n-grams."""
    return _apply_per_bucket(counts, _sum_bucket_counts, n_partitions)


def unpack_shared_flags(responses: pa.Table) -> np.ndarray:
    """Decode one shard's ``find_shared_cells`` responses into a flag per n-gram."""

    def decode_mask(response: bytes) -> np.ndarray:
        indices = unpack_ascending(response)
        mask = np.zeros(indices[-1], bool)
        mask[indices[:-1]] = True
        return mask

    return np.concatenate(list(map(decode_mask, _sort_responses(responses))))


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Decode one shard's ``aggregate_host_counts`` responses into a count per n-gram it sent."""
    return np.concatenate(
        [np.empty(0, np.int64), *map(_unpack_counts, _sort_responses(responses))]
    )


def _hash_tokens(text: bytes) -> np.ndarray:
    """Hash each space-terminated token. Hashing is vectorized for tokens of up to 16 bytes."""
    data = np.frombuffer(text + bytes(16), np.uint8)
    ends = np.flatnonzero(data == ord(" "))
    starts = np.append(0, ends[:-1] + 1)
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix64(lengths.astype(np.uint64) + _HASH_MULTIPLIER)
    for offset in (0, 8):
        chunk = uint64_view[starts + offset] & _LOW_BYTE_MASKS.take(
            lengths - offset, mode="clip"
        )
        hashes = mix64(hashes + chunk)
    long_indices = np.flatnonzero(lengths > 16)
    long_tokens = (
        text[start:end]
        for start, end in zip(
            starts[long_indices].tolist(), ends[long_indices].tolist()
        )
    )
    hashes[long_indices] = np.fromiter(
        map(xxh3_64_intdigest, long_tokens), np.uint64, len(long_indices)
    )
    return hashes


def _hashes_to_cells(shard: Mapping, hashes: np.ndarray) -> np.ndarray:
    return hashes // np.uint64(2**64 // (shard["host_bytes"] * CELLS_PER_BYTE) + 1)


def _rows(
    shard: Mapping, cells: np.ndarray, /, **columns: Callable[[slice], bytes]
) -> pa.Table:
    """Build one row per bucket of the sorted cells, calling each of ``columns`` on its slice."""
    buckets = cells.astype(np.int64) // (BUCKET_BYTES * CELLS_PER_BYTE)
    starts = np.flatnonzero(mark_run_starts(buckets))
    slices = list(map(slice, starts, [*starts[1:], None]))
    key_columns = {name: pa.repeat(shard[name], len(starts)) for name in SHARD_KEY}
    packed = {
        name: pa.array(map(pack, slices), pa.binary()) for name, pack in columns.items()
    }
    return pa.table({**key_columns, "bucket": buckets[starts], **packed})


def _apply_per_bucket(
    df: DataFrame, func: Callable[[pa.Table], list[bytes]], n_partitions: int
) -> DataFrame:
    def build_response_rows(bucket: pa.Table) -> pa.Table:
        responses = pa.array(func(bucket), pa.binary())
        return bucket.select([*SHARD_KEY, "bucket"]).append_column("answer", responses)

    buckets = df.repartition(n_partitions, "host", "bucket").groupBy("host", "bucket")
    return buckets.applyInArrow(build_response_rows, RESPONSE_SCHEMA)


def _sort_responses(responses: pa.Table) -> list[bytes]:
    return responses.sort_by("bucket")["answer"].to_pylist()


def _find_shared_in_bucket(bucket: pa.Table) -> list[bytes]:
    """For each row, pack the indices of its shared cells, followed by its total cell count."""
    shard_cells = list(map(unpack_ascending, bucket["cells"].to_pylist()))
    all_cells = np.sort(
        np.concatenate([cells[mark_run_starts(cells)] for cells in shard_cells])
    )
    shared = all_cells[~mark_run_starts(all_cells)]
    masks = (
        shared.searchsorted(cells) < shared.searchsorted(cells, "right")
        for cells in shard_cells
    )
    return [pack_ascending(np.flatnonzero(np.append(mask, True))) for mask in masks]


def _sum_bucket_counts(bucket: pa.Table) -> list[bytes]:
    shard_hashes = list(map(unpack_ascending, bucket["runs"].to_pylist()))
    unique_hashes, inverse = np.unique(
        np.concatenate(shard_hashes), return_inverse=True
    )
    ids_by_shard = np.split(
        inverse, lengths_to_offsets(list(map(len, shard_hashes)))[1:-1]
    )
    totals = np.zeros(len(unique_hashes), np.int64)
    ids_by_hot_page = defaultdict(list)
    for ngram_ids, hot_page, packed in zip(
        ids_by_shard, bucket["crowd"].to_pylist(), bucket["counts"].to_pylist()
    ):
        counts = _unpack_counts(packed)
        if hot_page:
            ids_by_hot_page[hot_page].append(ngram_ids[counts > 0])
        else:
            totals[ngram_ids] += counts
    for id_arrays in ids_by_hot_page.values():
        totals[np.unique(np.concatenate(id_arrays))] += 1
    return [_pack_counts(totals[ngram_ids]) for ngram_ids in ids_by_shard]


def _pack_counts(counts: np.ndarray) -> bytes:
    return pack_ascending(lengths_to_offsets(counts))


def _unpack_counts(packed: bytes) -> np.ndarray:
    return np.diff(unpack_ascending(packed)).astype(np.int64)
