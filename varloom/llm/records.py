"""Token ids stored as length-delimited binary records, with a separate index for random access.

A dataset is a folder of shards whose file names sort in document order::

    shard-N.records   per document: length (8 bytes), its checksum (4), payload, its checksum (4)
    shard-N.index     per document: record byte offset (8), token offset within the shard (8)
    manifest/         Parquet: shard, n_records, n_tokens, first_token

A payload contains the document id (8 bytes), a non-null flag for it (1), the token id width (1), and
the token ids: 2 bytes each if the vocabulary fits, otherwise 4. All numbers are little-endian.
Checksums are masked CRC-32s, so they stay reliable for data that itself contains checksums.

Tasks write to temporary files and rename them on completion, so a retried task only overwrites its
own shard. The manifest is written last as the commit marker; a dataset is invalid without it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, pairwise
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.errors import InputError
from varloom.files import FileSystemClient, literal_path
from varloom.llm.frames import StagingTables
from varloom.llm.texts import lengths_to_offsets, iter_row_slices
from varloom.llm.tokens import ENCODED_BYTES, Encoder, Vocabulary, pack_token_ids
from varloom.operators.joins import tasks_for
from varloom.operators.running import running_sum, with_running_aggregates

# Standard CRC mask for record formats: rotate right by 15 bits and add this constant.
MASK_DELTA = 0xA282EAD8

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_FORMAT = "<q?B"
_INDEX_ENTRY_DTYPE = np.dtype([("offset", "<i8"), ("start", "<i8")])

# Rows with the same id are sorted by a text prefix of this length, then by a hash of the full text.
_SORT_PREFIX_CHARS = 64

_BUFFER_BYTES = 1 << 20
_RECORDS_PER_BATCH = 512
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_records(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, shards: int | None = None
) -> None:
    """Tokenize each full ``text`` and write one record per row, in ascending ``doc_id`` order.

    ``folder`` must not exist yet and must be accessible to all executors. ``shards`` defaults to a
    count based on the input size. Null or empty text is encoded as just the end token. Null ids
    sort first. Rows with duplicate ids are all written, in an order determined only by their text,
    and may span several shards. Other columns are ignored. Empty input produces a dataset with no
    shards.
    """
    fs_client = FileSystemClient(docs.sparkSession)
    if fs_client.exists(folder):
        raise InputError(f"{folder} already exists")
    folder = fs_client.qualified(folder)
    get_encoder = vocabulary.shipped(docs.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            shard = TaskContext.get().partitionId()
            counts = _write_shard(
                _shard_path(folder, shard), chain([first_batch], batches), get_encoder()
            )
            yield pa.RecordBatch.from_pylist([{"shard": shard, **counts}])

    tiebreakers = {
        "opening": F.substring("text", 1, _SORT_PREFIX_CHARS),
        "lot": F.xxhash64("text"),
        # Break ties between exact duplicates by source partition, which is stable across retries.
        "origin": F.spark_partition_id(),
    }
    shard_stats = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .withColumns(tiebreakers)
        .repartitionByRange(shards or tasks_for(docs), "doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", *tiebreakers)
        .select("doc_id", F.make_valid_utf8("text").alias("text"))
        .mapInArrow(write_partition, "shard long, n_records long, n_tokens long")
    )
    with StagingTables() as staging:
        shard_stats = staging.store(shard_stats, "shards")
        manifest = with_running_aggregates(
            shard_stats, [], ["shard"], first_token=running_sum("n_tokens")
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record as ``(doc_id, start, n_tokens, ids)``; a checksum mismatch fails the job.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit values.
    With ``shuffle_seed``, rows are returned in a random order that depends only on the seed. Only
    the index entries are shuffled; each record is then fetched by its offset.
    """
    fs_client = FileSystemClient(spark)
    folder = fs_client.qualified(folder)
    manifest = spark.read.parquet(literal_path(fs_client.require(f"{folder}/manifest")))
    n_partitions = max(manifest.count(), 1)
    shards = manifest.repartitionById(n_partitions, F.col("shard").cast("int"))

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield _read_index(folder, manifest_row)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _RECORDS_PER_BATCH):
                yield _fetch_records(folder, batch[start : start + _RECORDS_PER_BATCH])

    if shuffle_seed is None:
        return shards.mapInArrow(
            lambda batches: fetch_batches(read_entries(batches)), _DOCUMENTS_SCHEMA
        )
    sort_keys = F.xxhash64(F.lit(shuffle_seed), "start"), F.col("start")
    index = shards.mapInArrow(read_entries, "shard long, offset long, start long")
    shuffled = index.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return shuffled.mapInArrow(fetch_batches, _DOCUMENTS_SCHEMA)


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def read_record(file: pa.NativeFile, offset: int) -> tuple[int | None, np.ndarray]:
    """Return the document id and token ids of the record at ``offset`` in an open shard."""
    length = int.from_bytes(_read_with_checksum(file, offset, _LENGTH_BYTES), "little")
    payload = _read_with_checksum(
        file, offset + _LENGTH_BYTES + _CHECKSUM_BYTES, length
    )
    doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    token_ids = np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT)
    )
    return doc_id if has_id else None, token_ids


def _encode_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    payload = (
        struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def _read_with_checksum(file: pa.NativeFile, offset: int, size: int) -> bytes:
    data = file.read_at(size + _CHECKSUM_BYTES, offset)
    if masked_checksum(data[:size]) != data[size:]:
        raise InputError(f"the record data at byte {offset} is damaged")
    return data[:size]


def _write_shard(
    path: str, batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> dict[str, int]:
    token_dtype = "<u2" if encoder.greatest_id < 1 << 16 else "<u4"
    n_records = n_tokens = n_bytes = 0
    with _open_atomic_output(f"{path}.index") as index_file, _open_atomic_output(
        f"{path}.records"
    ) as records_file:
        for rows in (
            b[row_slice]
            for b in batches
            for row_slice in iter_row_slices(b["text"], ENCODED_BYTES)
        ):
            token_ids, offsets = encoder.encode(rows["text"])
            token_ids = token_ids.astype(token_dtype)
            record_sizes = [
                records_file.write(_encode_record(doc_id, token_ids[start:end]))
                for doc_id, (start, end) in zip(
                    rows["doc_id"].to_pylist(), pairwise(offsets)
                )
            ]
            entries = np.empty(len(rows), _INDEX_ENTRY_DTYPE)
            entries["offset"] = n_bytes + lengths_to_offsets(record_sizes)[:-1]
            entries["start"] = n_tokens + offsets[:-1]
            index_file.write(entries.tobytes())
            n_records += len(rows)
            n_tokens += len(token_ids)
            n_bytes += sum(record_sizes)
    return {"n_records": n_records, "n_tokens": n_tokens}


def _read_index(folder: str, manifest_row: dict[str, int]) -> pa.RecordBatch:
    filesystem, path = _locate(f"{_shard_path(folder, manifest_row['shard'])}.index")
    with filesystem.open_input_file(path) as file:
        data = file.read()
    if len(data) != manifest_row["n_records"] * _INDEX_ENTRY_DTYPE.itemsize:
        raise InputError(f"the index {path} is damaged")
    entries = np.frombuffer(data, _INDEX_ENTRY_DTYPE)
    columns = {
        "shard": np.full(len(entries), manifest_row["shard"]),
        "offset": entries["offset"].copy(),
        "start": entries["start"] + manifest_row["first_token"],
    }
    return pa.record_batch(columns)


def _fetch_records(folder: str, entries: pa.RecordBatch) -> pa.RecordBatch:
    filesystem, root = _locate(folder)
    shards = entries["shard"].to_numpy()
    offsets = entries["offset"].to_pylist()
    doc_ids = [None] * len(entries)
    token_ids = [None] * len(entries)
    for shard in np.unique(shards):
        with filesystem.open_input_file(
            path := f"{_shard_path(root, shard)}.records"
        ) as file:
            try:
                for row in np.flatnonzero(shards == shard):
                    doc_ids[row], token_ids[row] = read_record(file, offsets[row])
            except InputError as error:
                raise InputError(f"{path}: {error}") from None
    counts = np.array([len(ids) for ids in token_ids], np.int64)
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "start": entries["start"],
        "n_tokens": counts,
        "ids": pack_token_ids(np.concatenate(token_ids), lengths_to_offsets(counts)),
    }
    return pa.record_batch(columns)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}"


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and path; tasks cannot call Hadoop."""
    scheme = urlsplit(path).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        path.replace("s3a:", "s3:", 1) if scheme == "s3a" else path
    )


@contextmanager
def _open_atomic_output(path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that is renamed to ``path`` on success."""
    filesystem, path = _locate(path)
    parent, _, name = path.rpartition("/")
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
