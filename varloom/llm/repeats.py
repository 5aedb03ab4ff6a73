"""Exact substring deduplication: remove every long substring that repeats in a corpus.

Duplicates are found by adding the corpus to a ``SuffixIndex`` in batches. Since the whole corpus is
available up front, passages are first prefiltered by counting their hashes, without their bytes:

- A passage with a unique anchor cannot match anything, so it is not indexed.
- Identical passages are duplicates over their full length. One representative is indexed, if its
  anchor also occurs elsewhere. A text with a million copies is therefore indexed at most once.
- A skewed anchor, with too many distinct passages for one task, is handled by splitting those
  passages again with longer anchors. An anchor as long as the window has only one distinct passage,
  so this always terminates.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.errors import InputError
from varloom.files import FileSystemClient
from varloom.llm.frames import (
    StagingTables,
    materialize_table,
    columns_except,
    text_hash_key,
)
from varloom.llm.passages import RANKED_BYTES, list_passages
from varloom.llm.suffix_index import SuffixIndex
from varloom.operators.joins import round_up_to_parallelism, join_lookup
from varloom.session import new_shared_path

WINDOW_BYTES = 200

# Average number of windows per index shard, and the number above which an anchor counts as skewed.
SHARD_WINDOWS = 100_000
CROWDED_WINDOWS = 50_000


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, batches: int = 4
) -> DataFrame:
    """Remove from each ``text`` every byte covered by a duplicated ``window``-byte substring.

    Matching uses the UTF-8 bytes of the unmodified input. All occurrences are removed, whether in
    other documents, in the same one or overlapping, but no match spans two documents. Each row gets:

    - ``spans``: the maximal removed byte ranges ``(start, end)``, in order.
    - ``n_bytes`` and ``n_removed``: the original and removed byte counts.
    - ``kept``: the remaining bytes.
    - ``text``: the remaining text, without any partial characters at span boundaries.

    Null text is treated as empty and stays null. Ids are ignored: every row is its own document, so
    duplicate rows lose all their text unless it is shorter than the window. Existing columns with
    these names are overwritten. ``batches`` does not affect the result.
    """
    passthrough = F.struct(
        *columns_except(docs, ["text", "kept", "spans", "n_bytes", "n_removed"])
    )
    data = F.col("text").cast("binary").alias("data")
    texts = docs.select(passthrough.alias("row"), text_hash_key().alias("key"), data)
    empty_array = F.array().cast("array<int>")
    with_ranges = join_lookup(
        texts, find_duplicate_ranges(docs, window, batches), ["key"]
    ).withColumns({name: F.coalesce(name, empty_array) for name in ("start", "end")})

    n_bytes = F.coalesce(F.length("data"), F.lit(0))
    gaps = F.array_prepend("end", 0), F.array_append("start", n_bytes)
    spans = F.arrays_zip("start", "end")
    n_removed = F.aggregate(
        spans, F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )

    def concat_remaining(
        slice_fn: Callable[[Column, Column, Column], Column],
    ) -> Column:
        parts = _bind_data_once(lambda data: F.zip_with(*gaps, partial(slice_fn, data)))
        return F.array_join(parts.cast("array<string>"), "")

    results = F.struct(
        F.when(F.col("data").isNotNull(), concat_remaining(_slice_utf8)).alias("text"),
        concat_remaining(_slice_bytes).cast("binary").alias("kept"),
        spans.alias("spans"),
        n_bytes.cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
    )
    return with_ranges.select("row", results.alias("results")).select(
        "row.*", "results.*"
    )


def find_duplicate_ranges(docs: DataFrame, window: int, batches: int) -> DataFrame:
    """Return ``(key, start, end)`` per text with duplicates, with its maximal ranges as arrays."""
    if window < 2 * RANKED_BYTES or batches < 1:
        raise InputError(
            f"repeats need a window of {2 * RANKED_BYTES} bytes or more, and a batch"
        )
    data = F.col("text").cast("binary").alias("data")
    segments = docs.where(F.octet_length("text") >= window)
    segments = segments.select(
        text_hash_key().alias("key"), F.lit(0).alias("start"), data
    )

    with StagingTables() as staging:
        range_dfs, candidate_dfs = [], []
        for anchor_bytes in (window // 2, window - window // 10, window):
            duplicate_ranges, candidates = _prefilter_passages(
                segments, window, anchor_bytes, staging
            )
            range_dfs.append(duplicate_ranges)
            candidate_dfs.append(candidates.where(~F.col("crowded")))
            segments = candidates.where("crowded")
            if segments.isEmpty():
                break
        range_dfs += _find_duplicates_with_index(
            reduce(DataFrame.union, candidate_dfs), window, batches, staging
        )
        return materialize_table(
            _merge_ranges(reduce(DataFrame.union, range_dfs)), "repeats"
        )


def _prefilter_passages(
    segments: DataFrame, window: int, anchor_bytes: int, staging: StagingTables
) -> tuple[DataFrame, DataFrame]:
    """Return exact-duplicate ranges, and each repeated anchor's distinct passages with their bytes."""
    is_repeated = (F.sum("uses") > 1).alias("recurs")
    with StagingTables() as temp_staging:
        passages = temp_staging.store(
            list_passages(segments, window, anchor_bytes), "passages"
        )
        repeated_anchors = passages.groupBy("anchor").agg(is_repeated).where("recurs")
        matched = staging.store(
            join_lookup(passages, repeated_anchors, ["anchor"], "left_semi"), "shared"
        )

    representative = F.min(F.struct("key", "origin", "start", "length", "uses")).alias(
        "first"
    )
    distinct = matched.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), representative
    )
    distinct = staging.store(
        distinct.select("anchor", "digest", "copies", "first.*"), "distinct"
    )
    duplicate_keys = distinct.where(F.col("copies") > 1).select("anchor", "digest")
    duplicates = join_lookup(matched, duplicate_keys, ["anchor", "digest"], "left_semi")

    is_skewed = F.sum(F.col("length") - (window - 1)) > CROWDED_WINDOWS
    anchors = (
        distinct.groupBy("anchor")
        .agg(is_repeated, is_skewed.alias("crowded"))
        .where("recurs")
    )
    locations = (
        join_lookup(distinct, anchors, ["anchor"], "inner")
        .groupBy("key", "origin")
        .agg(
            F.collect_list(F.struct("start", "length", "anchor", "crowded")).alias(
                "wanted"
            )
        )
    )
    candidates = staging.store(
        _with_passage_bytes(staging.store(locations, "wanted"), segments), "contested"
    )
    return (
        duplicates.select(
            "key", "start", (F.col("start") + F.col("length")).alias("end")
        ),
        candidates,
    )


def _with_passage_bytes(locations: DataFrame, segments: DataFrame) -> DataFrame:
    join_keys = ["key", "origin"]
    sources = segments.select("key", F.col("start").alias("origin"), "data")
    sources = join_lookup(
        sources, locations.select(join_keys), join_keys, "left_semi"
    ).dropDuplicates(join_keys)

    def attach_bytes(data: Column, passage: Column) -> Column:
        start = passage["start"] - F.col("origin")
        return passage.withField(
            "data", _slice_bytes(data, start, start + passage["length"])
        )

    passages = _bind_data_once(
        lambda data: F.transform("wanted", partial(attach_bytes, data))
    )
    exploded = sources.join(locations, join_keys).select("key", F.inline(passages))
    return exploded.select("key", "start", "data", "anchor", "crowded")


def _find_duplicates_with_index(
    passages: DataFrame, window: int, batches: int, staging: StagingTables
) -> list[DataFrame]:
    """Add passages to a temporary suffix index and return the duplicate ranges found per batch."""
    spark = passages.sparkSession
    n_windows = passages.agg(F.sum(F.length("data") - (window - 1))).first()[0]
    if not n_windows:
        return []
    folder = new_shared_path(spark, "scratch/suffixes")
    staging.callback(FileSystemClient(spark).make_scratch_folder(folder))
    n_shards = round_up_to_parallelism(passages, math.ceil(n_windows / SHARD_WINDOWS))
    index = SuffixIndex(spark, folder, window, n_shards)
    batch_id = F.pmod(F.xxhash64("key"), F.lit(batches))
    return [index.add(passages.where(batch_id == i)) for i in range(batches)]


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges into sorted ``start`` and ``end`` arrays."""
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_range = F.col("reached").isNull() | (F.col("start") > F.col("reached"))

    def collect_at_range_starts(name: str) -> Column:
        return F.sort_array(F.collect_list(F.when(starts_new_range, F.col(name))))

    return (
        ranges.distinct()
        .withColumn("reached", F.max("end").over(preceding_rows))
        .groupBy("key")
        .agg(
            collect_at_range_starts("start").alias("start"),
            F.array_append(collect_at_range_starts("reached"), F.max("end")).alias(
                "end"
            ),
        )
    )


def _bind_data_once(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the ``data`` column, reading the column only once per row.

    Spark copies a binary column on every read, so reading it once per span would take time
    quadratic in the text length. Lambda variables are not copied.
    """
    return F.transform(F.array("data"), func)[0]


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, F.greatest(end - start, F.lit(0)))


def _slice_utf8(data: Column, start: Column, end: Column) -> Column:
    return _slice_bytes(
        data,
        _align_to_char_boundary(data, start, 1),
        _align_to_char_boundary(data, end, -1),
    )


def _align_to_char_boundary(data: Column, place: Column, direction: int) -> Column:
    """Align the byte offset ``place`` to the nearest UTF-8 character boundary in ``direction``."""
    aligned = place + 3 * direction
    for step in (2, 1, 0):
        candidate = place + step * direction
        is_continuation = F.substring(data, candidate + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        aligned = F.when(is_continuation, aligned).otherwise(candidate)
    return aligned
