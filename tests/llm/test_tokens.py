"""Tests that token ids match the tokenizer and round-trip through packing and binary records."""

from __future__ import annotations

import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    needs_tokenizers,
    generate_text,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows
from varloom.errors import InputError
from varloom.llm import tokens
from varloom.llm.packing import assemble_sequences, chunk_documents, pack_chunks, place
from varloom.llm.queries import packed_pieces, token_records
from varloom.llm.records import read_records, write_records
from varloom.llm.tokens import Encoder, Vocabulary

pytestmark = needs_tokenizers

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [*"ab Z9.,;!' \n\t\r  ́éΣİ東🙂", "  ", "'s", "the", "<|endoftext|>", "<"]


@cache
def loaded(name: str) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(Vocabulary.named(name, 0).path).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json, 0)


def reference_token_ids(text: str | None, name: str, end_id: int = 0) -> list[int]:
    return [*loaded(name)[0].encode(text or "", add_special_tokens=False).ids, end_id]


def ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_texts(encoder: Encoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def assert_valid_packing(rows, capacity: int) -> int:
    """Assert that sequences are contiguous from offset 0 and within capacity; return their count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
@example(["\n\n", "a"])
def test_piecewise_encoding_matches_whole_text_encoding(name, texts):
    assert encode_texts(loaded(name)[1], texts) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2_000)
    for text in (generate_text(seed, 300) for seed in range(5)):
        assert encode_texts(loaded(BYTE_LEVEL)[1], [text]) == [
            reference_token_ids(text, BYTE_LEVEL)
        ]


def test_texts_are_not_split_when_tokens_span_words():
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "two words": 70_000}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Split(";", "removed")
    assert encode_texts(Encoder(tokenizer.to_str(), 9), ["two words;x y"]) == [
        [70_000, 0, 9]
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_chunk_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps: list[int], target_index: int, length: int) -> int:
        gap_counts = Counter(
            gap - length * (i == target_index) for i, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    gaps: list[int] = []
    for length, sequence, offset in zip(lengths, *place(lengths, 12)):
        costs = [
            sum_of_squares(gaps, i, length)
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        if costs:
            assert sum_of_squares(gaps, sequence, length) == min(costs)
        else:
            gaps.append(12)
        assert offset == 12 - gaps[sequence] <= 12 - length
        gaps[sequence] -= length


def test_edge_case_documents_are_chunked_packed_and_assembled_losslessly(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" the" * count for count in (30, 31, 32, 63, 64)),
        generate_text(1, 30_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "a")]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "length", "ids"
    )
    packed_df = pack_chunks(
        chunk_documents(docs, Vocabulary.named(BYTE_LEVEL, 0), 32), 32, pool_pieces=500
    )
    chunks = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = reference_token_ids(text, BYTE_LEVEL)
        boundaries = [0, *range((len(ids) - 1) % 32 + 1, len(ids) + 1, 32)]
        spans = enumerate(pairwise(boundaries))
        expected.update(
            (doc_id, n, a, b - a, ids_to_bytes(ids[a:b])) for n, (a, b) in spans
        )
    assert Counter(chunk[:5] for chunk in chunks) == expected
    assert_valid_packing(chunks, 32)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[c.sequence_id][4 * c.offset :].startswith(c.ids) for c in chunks
    )


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 2_048) for _ in range(9_000)]
    chunks_df = table(spark, enumerate(lengths), "doc_id long, length long")
    packed_rows = pack_chunks(chunks_df).collect()
    assert assert_valid_packing(packed_rows, 2_048) <= 1.002 * sum(lengths) / 2_048
    assert sorted(packed_rows) == sorted(
        pack_chunks(chunks_df.repartition(7)).collect()
    )


def test_packing_distributes_duplicates_across_pools_and_skips_invalid_lengths(spark):
    chunks_df = table(spark, [(5,)] * 400 + [(None,), (0,), (11,)], "length int")
    packed_rows = pack_chunks(
        with_conflicting_columns(chunks_df, "offset"), 10, pool_pieces=101
    ).collect()
    assert Counter(row.length for row in packed_rows if row.offset is None) == {
        None: 1,
        0: 1,
        11: 1,
    }
    pool_sizes = Counter(row.sequence_id % 4 for row in packed_rows if row.length == 5)
    assert pool_sizes.total() == 400
    assert max(pool_sizes.values()) < 150


def test_packing_of_sample_documents_is_near_optimal(spark, sample_dir):
    ids = {
        d["doc_id"]: reference_token_ids(d["text"], BYTE_LEVEL)
        for d in stored(sample_dir, "documents")
    }
    chunks = packed_pieces(spark, sample_dir).collect()
    n_tokens = sum(map(len, ids.values()))
    assert sum(chunk.length for chunk in chunks) == n_tokens
    for doc_id, _, start, length, checksum, *_ in chunks:
        assert checksum == zlib.crc32(ids_to_bytes(ids[doc_id][start : start + length]))
    assert assert_valid_packing(chunks, 2_048) <= math.ceil(n_tokens / 2_048) + 1


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    """Write an edge-case dataset; return its path and ordered ``(doc_id, token ids)`` pairs."""
    rows = [
        (None, "no id"),
        (-5, "below zero"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)]),
    ]
    rows += [(50, "same"), (50, "same"), (50, "twin")]
    rows += [(i, generate_text(i, 9)) for i in range(60, 200)]
    dataset_dir = tmp_path_factory.mktemp("records") / "with space"
    docs = with_conflicting_columns(
        table(spark, reversed(rows), "doc_id long, text string"), "shard"
    )
    write_records(docs, str(dataset_dir), Vocabulary.named(WORD_LEVEL, 1), shards=4)
    return dataset_dir, [
        (doc_id, reference_token_ids(text, WORD_LEVEL, 1)) for doc_id, text in rows
    ]


def test_records_round_trip_with_cumulative_offsets(spark, records):
    dataset_dir, expected = records
    starts = [0, *accumulate(len(ids) for _, ids in expected)]
    expected_rows = [
        (d, start, len(ids), ids_to_bytes(ids))
        for (d, ids), start in zip(expected, starts)
    ]
    assert read_records(spark, str(dataset_dir)).collect() == expected_rows


def test_record_files_match_documented_format(records):
    def masked_crc32(data: bytes) -> int:
        crc = zlib.crc32(data)
        return (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32

    dataset_dir, expected = records
    actual = []
    for shard in sorted(dataset_dir.glob("*.records")):
        data, offset, n_tokens, index_entries = shard.read_bytes(), 0, 0, []
        while offset < len(data):
            length, length_crc = struct.unpack_from("<QI", data, offset)
            payload, payload_crc = struct.unpack_from(f"<{length}sI", data, offset + 12)
            assert (length_crc, payload_crc) == (
                masked_crc32(data[offset : offset + 8]),
                masked_crc32(payload),
            )
            doc_id, has_id, width = struct.unpack_from("<q?B", payload)
            ids = np.frombuffer(payload[10:], f"<u{width}").tolist()
            actual.append((doc_id if has_id else None, ids))
            index_entries.append((offset, n_tokens))
            offset = offset + length + 16
            n_tokens = n_tokens + len(ids)
        assert (
            list(struct.iter_unpack("<qq", shard.with_suffix(".index").read_bytes()))
            == index_entries
        )
    assert actual == expected


def test_shuffled_read_is_permutation_determined_by_seed(spark, records):
    unshuffled, shuffled, same_seed, other_seed = (
        read_records(spark, str(records[0]), seed).collect() for seed in (None, 1, 1, 2)
    )
    assert sorted(shuffled, key=lambda row: row.start) == unshuffled
    assert shuffled == same_seed != other_seed


@pytest.mark.parametrize(
    ("suffix", "place"), [("records", 3), ("records", 23), ("index", 0)]
)
def test_detects_single_bit_corruption(spark, tmp_path, suffix, place):
    dataset_dir = tmp_path / "set"
    write_records(
        documents(spark, ["some words"]),
        str(dataset_dir),
        Vocabulary.named(WORD_LEVEL, 1),
        1,
    )
    (file,) = dataset_dir.glob(f"*.{suffix}")
    # Flip one bit to simulate corruption.
    data = bytearray(file.read_bytes())
    data[place] ^= 1
    file.write_bytes(data)
    with pytest.raises(PythonException, match="damaged"):
        read_records(spark, str(dataset_dir)).collect()


@pytest.mark.parametrize(
    "texts", [["same"] * 300, [generate_text(i, 5) for i in range(300)]]
)
def test_rows_with_same_id_are_distributed_across_shards(spark, tmp_path, texts):
    docs = table(spark, [(None, text) for text in texts], "doc_id long, text string")
    write_records(docs, f"{tmp_path}/set", Vocabulary.named(WORD_LEVEL, 1), shards=3)
    shards = spark.read.parquet(f"{tmp_path}/set/manifest").collect()
    assert max(shard.n_records for shard in shards) < 220
    actual = [row.ids for row in read_records(spark, f"{tmp_path}/set").collect()]
    assert actual == [
        ids_to_bytes(reference_token_ids(text, WORD_LEVEL, 1)) for text in sorted(texts)
    ]


def test_existing_dataset_is_not_overwritten(spark, records):
    with pytest.raises(InputError, match="already exists"):
        write_records(
            documents(spark, ["a"]), str(records[0]), Vocabulary.named(WORD_LEVEL, 1)
        )


def test_empty_input_returns_no_chunks_or_records(spark, tmp_path):
    empty_df = documents(spark, [])
    vocabulary = Vocabulary.named(BYTE_LEVEL, 0)
    assert pack_chunks(chunk_documents(empty_df, vocabulary)).collect() == []
    write_records(empty_df, f"{tmp_path}/set", vocabulary)
    assert read_records(spark, f"{tmp_path}/set").collect() == []


def test_sample_documents_round_trip_through_records(spark, sample_dir):
    expected, start = [], 0
    for doc in sorted(stored(sample_dir, "documents"), key=lambda doc: doc["doc_id"]):
        ids = reference_token_ids(doc["text"], WORD_LEVEL, 1)
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids_to_bytes(ids))))
        start += len(ids)
    assert to_sorted_rows(token_records(spark, sample_dir)) == expected
