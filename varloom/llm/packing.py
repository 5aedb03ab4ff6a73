"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm counts open sequences by remaining capacity and assigns each chunk so as to minimize
the sum of the squared counts (Csirik et al., "On the sum-of-squares algorithm for bin packing",
2006). This keeps gaps of every size available, so most sequences end up exactly full.

This variant processes chunks longest first and opens a sequence only when a chunk fits nowhere
else. The online algorithm also opens sequences to balance the counts, but a finite corpus would
never fill them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.errors import InputError
from varloom.llm.frames import materialize_table, columns_except, row_hash
from varloom.llm.texts import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    count_remaining_in_segment,
    iter_row_slices,
)
from varloom.llm.tokens import ENCODED_BYTES, Vocabulary, pack_token_ids
from varloom.operators.joins import join_listing

SEQUENCE_TOKENS = 2048

# Chunks are hashed into pools of roughly this size. Each pool wastes about one sequence.
POOL_CHUNKS = 8192


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents into ``(doc_id, piece, start, length, ids)`` chunks that fit a sequence.

    Only documents longer than ``capacity`` tokens are split, and only their first chunk may be
    short. ``start`` is the chunk's token offset in the document, and ``ids`` holds little-endian
    32-bit token ids. A null or empty text yields only the end-of-text token. Every row is treated
    as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise InputError("a sequence must hold at least one token")
    get_encoder = vocabulary.shipped(docs.sparkSession)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"], ENCODED_BYTES):
                ids, offsets = get_encoder().encode(batch["text"][row_slice])
                doc_lengths = np.diff(offsets)
                chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
                doc_indices = offsets_to_segment_ids(chunk_offsets)
                starts = np.maximum(
                    doc_lengths[doc_indices]
                    - count_remaining_in_segment(chunk_offsets) * capacity,
                    0,
                )
                boundaries = np.append(offsets[doc_indices] + starts, len(ids))
                columns = {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": (
                        np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
                    ).astype(np.int32),
                    "start": starts,
                    "length": np.diff(boundaries),
                    "ids": pack_token_ids(ids, boundaries),
                }
                yield pa.record_batch(columns)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_CHUNKS
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Only a ``length`` column is required. Rows whose length is null or outside 1 to ``capacity`` get
    null assignments. Other columns pass through, and the row hash selects the pool and breaks ties.
    The result is therefore independent of partitioning, unless a row has so many exact duplicates
    that they must be distributed by position. Existing ``sequence_id`` and ``offset`` columns are
    overwritten.
    """
    row = F.struct(*columns_except(chunks, ["sequence_id", "offset"]))
    length = F.col("length").cast("long")
    length = F.when(length.between(1, capacity), length).alias("length")
    key_columns = row_hash(row).alias("lot"), F.monotonically_increasing_id().alias(
        "serial"
    )
    staged = materialize_table(
        chunks.select(row.alias("row"), length, *key_columns), "pieces"
    )
    n_pools = max(math.ceil(staged.count() / pool_pieces), 1)
    skewed_keys = staged.groupBy("lot").count().where(F.col("count") > pool_pieces // 8)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("lot", "ascending")])
        sequence_ids, offsets = place(pool["length"].drop_null().to_pylist(), capacity)
        null_padding = [None] * pool["length"].null_count
        sequence_ids = (
            np.array(sequence_ids, np.int64) * n_pools + pool["pool"][0].as_py()
        ).tolist()
        columns = [
            pa.array(values + null_padding, pa.int64())
            for values in (sequence_ids, offsets)
        ]
        return pa.table([pool["row"], *columns], ["row", "sequence_id", "offset"])

    schema = (
        staged.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    pool_hash = F.when(F.isnull("count"), F.col("lot")).otherwise(F.xxhash64("serial"))
    pooled = join_listing(staged, skewed_keys, ["lot"]).select(
        "row", "length", "lot", F.pmod(pool_hash, F.lit(n_pools)).alias("pool")
    )
    return (
        pooled.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks in offset order into ``(sequence_id, doc_ids, offsets, ids)``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


def place(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign a sequence id and offset to each length in input order, breaking ties by best fit."""
    gap_counts = np.zeros(capacity + 1, np.int32)
    sequences_by_gap: list[list[int]] = [[] for _ in gap_counts]
    sequence_ids, offsets, n_sequences = [], [], 0
    for length in lengths:
        gaps = np.flatnonzero(gap_counts[length:]) + length
        if len(gaps):
            # The sum of squares drops 2n - 1 at the old gap and rises 2n + 1 at the new one, if any.
            added_cost = np.where(gaps > length, 2 * gap_counts[gaps - length] + 1, 0)
            gap = int(gaps[np.argmin(added_cost - 2 * gap_counts[gaps])])
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap = capacity
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        sequences_by_gap[gap - length].append(sequence_id)
        gap_counts[gap - length] += 1
        sequence_ids.append(sequence_id)
        offsets.append(capacity - gap)
    return sequence_ids, offsets
