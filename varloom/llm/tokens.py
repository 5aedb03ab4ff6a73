"""Encode whole texts as token ids, using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus repeat, so texts are split into pieces at boundaries that no token can span.
Each worker caches the ids of these pieces and calls the tokenizer only on cache misses.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from varloom.errors import InputError
from varloom.files import FileSystemClient
from varloom.llm.frames import with_text_udf_columns
from varloom.llm.texts import TextBuffer, lengths_to_offsets

# Storage format of token ids in a binary column.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes of text encoded per batch, and the size limit of each worker's piece cache.
ENCODED_BYTES = 4 << 20
REMEMBERED_BYTES = 48 << 20

_PIECES_PER_CALL = 64

# Splitting is enabled only if the tokenizer encodes this text identically with and without it.
_PROBE_TEXT = "It's so, Ann!\n\n  Two\ttabs \r\nand a.b; e.g. 12 345,6? naïve ΟΔΟΣ. x  y 'll (z):\n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and the end-of-document token id appended to every document.

    A path without a scheme is local to the driver; executors do not need a copy.
    """

    path: str
    end_id: int

    @classmethod
    def named(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Resolve the tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise InputError("name a folder of tokenizer files, or set TOKENIZER_DIR")
        return cls(f"{folder}/{name}", end_id)

    def shipped(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Broadcast the tokenizer and return a function that gets the calling worker's encoder."""
        fs, end_id = FileSystemClient(spark), self.end_id
        path = self.path if ":/" in self.path else f"file:{os.path.abspath(self.path)}"
        broadcast = spark.sparkContext.broadcast(
            {"definition": fs.read_text(fs.require(path))}
        )

        def get_encoder() -> Encoder:
            # Workers reuse a broadcast value across tasks, so cache the encoder in it.
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(
                    broadcast.value["definition"], end_id
                )
            return broadcast.value["encoder"]

        return get_encoder


class Encoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends an end id."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self.greatest_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

        special_tokens = [
            t.content.encode()
            for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._blanks = set(b" \n").difference(*special_tokens)
        self._stops = set(b".,;:!?").difference(*special_tokens)
        # Bytes that can start UTF-8 whitespace or a special token are not treated as word starts.
        excluded_bytes = [
            *range(0x21),
            0xC2,
            0xE1,
            0xE2,
            0xE3,
            *(token[0] for token in special_tokens),
        ]
        self._begins_word = ~np.isin(np.arange(256), excluded_bytes)

        probe = _PROBE_TEXT + "".join(
            f"a {token.decode()} b" for token in special_tokens
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        if self.encode(pa.array([probe]))[0].tolist() != [*expected_ids, end_id]:
            self._blanks = self._stops = set()

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text's ids."""
        texts = TextBuffer.of(strings)
        split_points = self._cuts(texts)
        pieces = TextBuffer(texts.data, split_points).to_arrow().dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(split_points, texts.offsets)]
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], self._end_id)
        pa.default_memory_pool().release_unused()
        return terminated_ids.astype(TOKEN_ID_DTYPE, copy=False), offsets + np.arange(
            len(offsets)
        )

    def _cuts(self, texts: TextBuffer) -> np.ndarray:
        """Return the byte offsets at which to split the texts into pieces.

        Splits fall between texts, before the space or newline that precedes a word, and between a
        letter and the punctuation that follows it.
        """
        data = texts.data
        is_split = np.zeros(len(data) + 1, bool)
        is_split[texts.offsets] = True
        space_pos = _find_byte_positions(data[:-1], self._blanks)
        is_split[
            space_pos[self._begins_word[data[space_pos + 1]] & ~is_split[space_pos + 1]]
        ] = True
        punct_pos = _find_byte_positions(data[1:], self._stops) + 1
        prev_lower = data[punct_pos - 1] | 0x20
        is_split[punct_pos[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, distinct: pa.Array) -> pa.LargeListArray:
        matches = pc.index_in(self._pieces, value_set=distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(uncached))
        pieces = pa.concat_arrays([self._pieces, uncached])
        ids = pa.concat_arrays([self._ids, self._tokenize(uncached)])
        # Frequent pieces tend to be cached early, so evict the newer half when the cache is full.
        n_retained = (
            len(pieces)
            if pieces.nbytes + ids.nbytes <= REMEMBERED_BYTES
            else len(pieces) // 2
        )
        self._pieces, self._ids = pieces[:n_retained], ids[:n_retained]
        return ids.take(cache_indices)

    def _tokenize(self, pieces: pa.Array) -> pa.LargeListArray:
        words = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids = [np.zeros(0, np.uint32)]
        counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _PIECES_PER_CALL):
            batch = words[start : start + _PIECES_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
            word_ids = np.array(encoded.word_ids, np.int64)
            counts[start : start + len(batch)] = np.bincount(
                word_ids, minlength=len(batch)
            )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), np.concatenate(ids)
        )


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the full token count of ``text`` including the end id (1 for null)."""
    get_encoder = vocabulary.shipped(docs.sparkSession)

    def count_tokens(strings: pa.Array) -> dict[str, np.ndarray]:
        return {"n_tokens": np.diff(get_encoder().encode(strings)[1])}

    return with_text_udf_columns(
        docs, count_tokens, "n_tokens long", slice_bytes=ENCODED_BYTES
    )


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each id sequence as binary, readable by ``numpy.frombuffer(value, TOKEN_ID_DTYPE)``."""
    data = ids.astype(TOKEN_ID_DTYPE, copy=False).view(np.uint8)
    return (
        TextBuffer(data, offsets * TOKEN_ID_DTYPE.itemsize).to_arrow().cast(pa.binary())
    )


def _find_byte_positions(data: np.ndarray, byte_values: set[int]) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for value in byte_values:
        mask |= data == value
    return np.flatnonzero(mask)
