"""Extract the main text of web pages by removing content repeated across a host's pages.

The token streams (tags and words) of a host's pages are concatenated, and a suffix array finds the
long token runs (n-grams) that occur on multiple distinct pages. Blocks covered by those runs are
boilerplate, while unique runs are kept. Articles also quote and copy each other, so within the
article body a run only counts as boilerplate if it occurs on most of the host's pages.

Repetition cannot detect user comments or the menu of a single-page host. Content is therefore also
dropped if the markup separates it from the article, or if it precedes the headline or follows the
article's last block.

A host too large for one task is split into shards, whose run counts ``run_counts`` aggregates. All
rules are applied to host-level totals, so the output does not depend on the sharding.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_hexdigest

from varloom.llm.frames import (
    materialize_bucketed_table,
    materialize_table,
    columns_except,
    row_hash,
    with_text_udf_columns,
)
from varloom.llm.markup import FURNITURE, UNMARKED, Block, read_page
from varloom.llm.run_counts import (
    COUNTS_SCHEMA,
    SKETCH_SCHEMA,
    PAGE_END,
    SHARD_KEY,
    build_count_rows,
    count_distinct_pages,
    aggregate_host_counts,
    build_sketch_rows,
    hash_ngrams,
    find_shared_cells,
    unpack_shared_flags,
    unpack_totals,
    mask_page_boundaries,
)
from varloom.llm.texts import mark_window_coverage, lengths_to_offsets, mark_run_starts
from varloom.operators.joins import join_lookup, tasks_for
from varloom.session import materialize

# Hosts above either limit are split into shards of roughly this size.
SHARE_PAGES = 256
SHARD_BYTES = 16 << 20

# Pages sampled per shard to detect skew: pages whose duplicates would overflow a shard.
SAMPLES_PER_SHARD = 8

# Compressed input bytes per task. Kept small because HTML parsing is slow.
TASK_BYTES = 2 << 20

# Hosts are sharded in multiple passes, so all shuffle files and shards are rarely on disk at once.
TURNS = 2

# A block is boilerplate if repeated runs cover at least this fraction of its words.
COVERED_FRACTION = 0.8

# Minimum weighted word count of the paragraphs after a headline, relative to the dominant style.
# Below 1 because user comments can be longer than the article.
PARAGRAPH_FRACTION = 0.35


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for classifying a run of ``run_tokens`` tags and words as boilerplate.

    Only pages with unique text ("witness" pages) are counted. Outside the article body, a run must
    occur on two of them. Inside it, a run must occur on a ``template_share`` fraction of them, and
    on at least ``template_pages``.
    """

    run_tokens: int = 8
    template_share: float = 0.75
    template_pages: int = 4


def extract_main_text(
    pages_df: DataFrame, repetition: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Replace each page's ``html`` with ``text`` (its space-joined main blocks) and ``n_chars``.

    Pages are parsed in full. Null, empty and boilerplate-only pages yield an empty string. Pages
    whose ``url`` is null or has no host are treated as one host. All rows are returned. Duplicates
    of a page count as one page, so they keep their text. Existing ``text`` and ``n_chars`` columns
    are overwritten.
    """
    row = F.struct(*columns_except(pages_df, ["html", "text", "n_chars"]))
    salt = F.xxhash64(row_hash(row), "html").alias("lot")
    rows = pages_df.select(
        row.alias("row"), extract_host("url").alias("host"), salt, "html"
    )
    num_tasks = tasks_for(pages_df, TASK_BYTES * TURNS)
    shards_df = _build_shards(rows, num_tasks)
    split_hosts_df = shards_df.where("host_bytes IS NOT NULL")

    def materialize_with_topic(answers: DataFrame, topic: str) -> DataFrame:
        return materialize_table(answers, "runs", "zstd").withColumn(
            "topic", F.lit(topic)
        )

    def apply_per_shard(
        df: DataFrame, answers: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        # The shards are already bucketed by this key, so only ``answers`` is shuffled.
        cogrouped = df.groupBy(*SHARD_KEY).cogroup(answers.groupBy(*SHARD_KEY))
        return cogrouped.applyInArrow(
            lambda share, shard_stats: func(
                share.to_pylist()[0], shard_stats, repetition
            ),
            schema,
        )

    sketches_df = split_hosts_df.mapInArrow(
        partial(_summarize_shards, repetition), SKETCH_SCHEMA
    )
    answers = materialize_with_topic(
        find_shared_cells(sketches_df, num_tasks), "elsewhere"
    )
    # Two counting passes are needed, since identifying witness pages requires the all-page counts.
    for topic, count_fn in (
        ("pages", _count_pages),
        ("witnesses", _count_witness_pages),
    ):
        counts_df = apply_per_shard(split_hosts_df, answers, count_fn, COUNTS_SCHEMA)
        answers = answers.union(
            materialize_with_topic(aggregate_host_counts(counts_df, num_tasks), topic)
        )
    output_schema = StructType([rows.schema["row"]]).add("text", "string")
    texts_df = apply_per_shard(shards_df, answers, _extract_shard_texts, output_schema)
    return texts_df.select(
        "row.*", "text", F.length("text").cast("long").alias("n_chars")
    )


def extract_host(url_col: str) -> Column:
    """Return a URL's lowercase host without user info or port, or an empty string if missing."""
    host = F.regexp_extract(url_col, r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1)
    return F.coalesce(F.lower(host), F.lit(""))


def extract_host_texts(
    html_pages: Sequence[str], repetition: BoilerplateConfig
) -> list[str]:
    """Return the main text of each page, given pages from a single host."""
    return _extract_unsharded_texts(
        _ParsedPages(pa.table(_read(html_pages)), repetition)
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling.

    Returns the sort order and each suffix's rank. Suffixes with equal prefixes have equal ranks.
    """
    ranks, prefix_len = tokens.astype(np.int64), 1
    while True:
        step = min(prefix_len, depth - prefix_len)
        keys = ranks << 32
        if step:
            keys[:-step] += ranks[step:] + 1
        order = np.argsort(keys)
        ranks[order] = np.cumsum(mark_run_starts(keys[order])) - 1
        prefix_len += step
        if prefix_len == depth:
            return order, ranks


def _read(html_pages: Sequence[str]) -> dict[str, list]:
    """Parse each page into tokens, a candidate block layout and a hash for detecting duplicates."""
    parsed: dict[str, list] = {"stream": [], "layout": [], "identity": []}
    for tokens, blocks in map(read_page, html_pages):
        blocks = _select_candidate_blocks(blocks)
        # Tokens are non-empty and contain no spaces, so an empty token can mark the end of a page.
        parsed["stream"].append(" ".join([*tokens, ""]).encode())
        parsed["layout"].append(json.dumps([block[1:] for block in blocks]))
        parsed["identity"].append(
            xxh3_128_hexdigest(" ".join(b.text for b in blocks).encode())
        )
    return parsed


def _parse_and_compress_html(rows: DataFrame) -> DataFrame:
    # Compress with zlib before shuffling: it compresses prose much better than the shuffle codec.
    def parse_batch(html_pages: pa.Array) -> dict[str, list]:
        parsed = _read(html_pages.to_pylist())
        return parsed | {
            "stream": [zlib.compress(stream, 1) for stream in parsed["stream"]]
        }

    schema = "stream binary, layout string, identity string"
    return with_text_udf_columns(rows, parse_batch, schema, column="html").drop("html")


def _build_shards(rows: DataFrame, num_tasks: int) -> DataFrame:
    """Materialize one row of ``pages`` per shard. ``host_bytes`` is null for single-shard hosts."""
    shards_by_bytes = F.sum(F.octet_length("html")) / SHARD_BYTES
    host_sizes_df = rows.groupBy("host").agg(
        F.ceil(F.greatest(F.count("*") / SHARE_PAGES, shards_by_bytes)).alias("shares"),
        F.greatest(F.sum(F.octet_length("html")), F.lit(1)).alias("host_bytes"),
    )
    large_hosts_df = materialize(host_sizes_df.where("shares > 1"), "hosts")
    skewed_df = _estimate_skewed_pages(rows)
    is_skewed = F.isnotnull("shares") & F.isnotnull("own_shares")
    content_shard = F.pmod(F.xxhash64("identity"), F.coalesce("shares", F.lit(1)))
    schema = "host string, crowd string, share long, host_bytes long, pages binary"

    def build_pass(pass_index: int) -> DataFrame:
        parsed_df = _parse_and_compress_html(
            rows.where(F.pmod(F.xxhash64("host"), F.lit(TURNS)) == pass_index)
        )
        return (
            join_lookup(
                join_lookup(parsed_df, large_hosts_df, ["host"]),
                skewed_df,
                ["host", "identity"],
            )
            .withColumn("crowd", F.when(is_skewed, F.col("identity")).otherwise(""))
            .withColumn(
                "share",
                F.when(is_skewed, F.pmod("lot", "own_shares")).otherwise(content_shard),
            )
            .drop("lot", "shares", "own_shares")
            .repartition(num_tasks, *SHARD_KEY)
            .groupBy(*SHARD_KEY)
            .applyInArrow(_serialize_shard, schema)
        )

    return materialize_bucketed_table(
        list(map(build_pass, range(TURNS))),
        "pages",
        SHARD_KEY,
        num_tasks,
        "uncompressed",
    )


def _estimate_skewed_pages(rows: DataFrame) -> DataFrame:
    """Estimate which pages have duplicates filling multiple shards. Only affects load balancing."""
    load = F.greatest(F.lit(1 / SHARE_PAGES), F.octet_length("html") / SHARD_BYTES)
    sample_prob = F.least(load * SAMPLES_PER_SHARD, F.lit(1.0))
    sample_df = rows.where(F.rand(0) < sample_prob).select(
        "host", (load / sample_prob).alias("load"), "html"
    )
    grouped = _parse_and_compress_html(sample_df).groupBy("host", "identity")
    skewed_df = grouped.agg(F.ceil(F.sum("load")).alias("own_shares")).where(
        "own_shares > 1"
    )
    return materialize_table(skewed_df, "crowds")


def _serialize_shard(share: pa.Table) -> pa.Table:
    streams = pa.array(
        map(zlib.decompress, share["stream"].to_pylist()), pa.large_binary()
    )
    pages = share.select(["row", "layout", "identity"]).append_column("stream", streams)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    with pa.ipc.new_stream(sink, pages.schema, options=options) as writer:
        writer.write_table(pages.combine_chunks())
    serialized = pa.array([sink.getvalue().to_pybytes()])
    return (
        share.select([*SHARD_KEY, "host_bytes"])
        .slice(0, 1)
        .append_column("pages", serialized)
    )


def _deserialize_shard(share: Mapping) -> pa.Table:
    return pa.ipc.open_stream(share["pages"]).read_all()


def _summarize_shards(
    repetition: BoilerplateConfig, shares: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in shares for shard in batch.to_pylist()):
        hashes = np.sort(
            _ParsedPages(_deserialize_shard(shard), repetition).hashed_runs()
        )
        yield from build_sketch_rows(
            shard, hashes[mark_run_starts(hashes)]
        ).to_batches()


def _count_pages(
    share: Mapping, answers: pa.Table, repetition: BoilerplateConfig
) -> pa.Table:
    """Count a shard's distinct pages for each run that may also occur in other shards."""
    runs = _ShardRuns(_ParsedPages(_deserialize_shard(share), repetition), answers)
    return build_count_rows(
        share, runs.hashes[runs.elsewhere], runs.own_pages[runs.elsewhere]
    )


def _count_witness_pages(
    share: Mapping, answers: pa.Table, repetition: BoilerplateConfig
) -> pa.Table:
    """Count a shard's distinct witness pages for each repeated run that may span shards."""
    runs = _ShardRuns(_ParsedPages(_deserialize_shard(share), repetition), answers)
    witness_counts, needs_aggregation = runs.own_witnesses()
    return build_count_rows(
        share, runs.hashes[needs_aggregation], witness_counts[needs_aggregation]
    )


def _extract_shard_texts(
    share: Mapping, answers: pa.Table, repetition: BoilerplateConfig
) -> pa.Table:
    table = _deserialize_shard(share)
    pages = _ParsedPages(table, repetition)
    if share["host_bytes"] is None:
        texts = _extract_unsharded_texts(pages)
    else:
        runs = _ShardRuns(pages, answers)
        texts = pages.texts(runs.numbers, runs.host_witnesses())
    return pa.table({"row": table["row"], "text": pa.array(texts, pa.string())})


def _extract_unsharded_texts(pages: _ParsedPages) -> list[str]:
    runs = pages.ranked_runs()
    is_repeated = count_distinct_pages(runs, pages.identities, runs.max() + 1) > 1
    return pages.texts(runs, pages.witnesses(runs, is_repeated))


class _ShardRuns:
    """Run counts for one shard. They equal the host totals unless flagged in ``elsewhere``."""

    def __init__(self, pages: _ParsedPages, answers: pa.Table):
        self._pages, self._answers = pages, answers
        self.hashes, self.numbers = np.unique(pages.hashed_runs(), return_inverse=True)
        self.own_pages = count_distinct_pages(
            self.numbers, pages.identities, len(self.hashes)
        )
        self.elsewhere = unpack_shared_flags(self._told("elsewhere"))

    def own_witnesses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return local witness counts per run and a mask of the runs to aggregate across shards."""
        is_repeated = self.own_pages > 1
        is_repeated[self.elsewhere] = unpack_totals(self._told("pages")) > 1
        return (
            self._pages.witnesses(self.numbers, is_repeated),
            is_repeated & self.elsewhere,
        )

    def host_witnesses(self) -> np.ndarray:
        witness_counts, needs_aggregation = self.own_witnesses()
        witness_counts[needs_aggregation] = unpack_totals(self._told("witnesses"))
        return witness_counts

    def _told(self, topic: str) -> pa.Table:
        return self._answers.filter(pc.equal(self._answers["topic"], topic))


class _ParsedPages:
    """One host's parsed pages, concatenated. ``runs`` holds the run ID at each token position."""

    def __init__(self, parsed: pa.Table, repetition: BoilerplateConfig):
        self._repetition = repetition
        self._width = repetition.run_tokens
        self._streams = parsed["stream"].to_pylist()
        self._layouts = parsed["layout"]
        self._lengths = [stream.count(b" ") + 1 for stream in self._streams]
        self._offsets = lengths_to_offsets(self._lengths)
        content_ids = (
            parsed["identity"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        self.identities = np.repeat(content_ids, self._lengths)

    def ranked_runs(self) -> np.ndarray:
        """Return run IDs based on suffix array ranks."""
        tokens = pc.split_pattern(
            pa.array(self._streams, pa.large_binary()), " "
        ).flatten()
        _, ranks = build_suffix_array(
            tokens.dictionary_encode().indices.to_numpy(), self._width
        )
        return mask_page_boundaries(ranks + 1, self._offsets, self._width)

    def hashed_runs(self) -> np.ndarray:
        """Return run hashes, which unlike ranks are comparable across shards."""
        return hash_ngrams(self._streams, self._offsets, self._width)

    def witnesses(self, runs: np.ndarray, is_repeated: np.ndarray) -> np.ndarray:
        """Count the distinct witness pages (those with non-repeated text) containing each run."""
        # Exclude pages that only copy another page, since they are not evidence of boilerplate.
        coverage = zip(self._blocks, self._covered_blocks(runs, is_repeated))
        is_witness = np.repeat(
            [_has_own_text(*page, self._repetition) for page in coverage], self._lengths
        )
        return count_distinct_pages(
            runs[is_witness], self.identities[is_witness], len(is_repeated)
        )

    def texts(self, runs: np.ndarray, witness_counts: np.ndarray) -> list[str]:
        """Return each page's main text, given the host-level witness count of each run."""
        config = self._repetition
        template_threshold = max(
            2, config.template_pages, config.template_share * witness_counts[PAGE_END]
        )
        on_several, on_most = (
            self._covered_blocks(runs, witness_counts >= n)
            for n in (2, template_threshold)
        )

        def join_blocks(stream: bytes, main_blocks: list[Block]) -> str:
            tokens = stream.split(b" ")
            parts = (
                b" ".join(tokens[b.first : b.first + b.n_words]) for b in main_blocks
            )
            return b" ".join(parts).decode()

        return list(
            map(
                join_blocks,
                self._streams,
                map(_select_main_blocks, self._blocks, on_several, on_most),
            )
        )

    @cached_property
    def _blocks(self) -> list[list[Block]]:
        """Each page's candidate blocks, without their text, which is held in the token streams."""
        layouts = map(json.loads, self._layouts.to_pylist())
        return [[Block("", *fields) for fields in layout] for layout in layouts]

    def _covered_blocks(
        self, runs: np.ndarray, run_mask: np.ndarray
    ) -> list[list[bool]]:
        """Return, for each page, whether each block is covered by the runs in ``run_mask``."""
        prefix_sums = lengths_to_offsets(
            mark_window_coverage(run_mask[runs] & (runs != PAGE_END), self._width)
        )
        blocks = [block for page in self._blocks for block in page]
        starts = np.repeat(self._offsets[:-1], list(map(len, self._blocks)))
        starts += np.array([block.first for block in blocks], np.int64)
        n_words = np.array([block.n_words for block in blocks], np.int64)
        covered = iter(
            (
                prefix_sums[starts + n_words] - prefix_sums[starts]
                >= COVERED_FRACTION * n_words
            ).tolist()
        )
        return [list(islice(covered, len(page))) for page in self._blocks]


def _select_candidate_blocks(blocks: Sequence[Block]) -> list[Block]:
    """Return the article's blocks if the markup declares one, else all non-``FURNITURE`` blocks."""
    best_place = max((block.place for block in blocks), default=FURNITURE)
    if best_place == FURNITURE:
        return []
    candidates = [block for block in blocks if block.place == best_place]
    # The headline may come just before the element that contains the article.
    headlines = [
        b
        for b in blocks[: blocks.index(candidates[0])]
        if b.is_headline and b.place > FURNITURE
    ]
    if headlines and not any(block.is_headline for block in candidates):
        return [headlines[-1]._replace(place=best_place), *candidates]
    return candidates


def _has_own_text(
    blocks: Sequence[Block], is_repeated: Sequence[bool], repetition: BoilerplateConfig
) -> bool:
    n_unique_words = sum(
        block.n_words for block, repeated in zip(blocks, is_repeated) if not repeated
    )
    return n_unique_words >= repetition.run_tokens


def _select_main_blocks(
    blocks: list[Block], on_several: Sequence[bool], on_most: Sequence[bool]
) -> list[Block]:
    """Return the main content blocks. Insets such as captions are kept only if not repeated."""
    candidates = [
        (b, repeated)
        for b, repeated, is_template in zip(blocks, on_several, on_most)
        if not is_template
    ]
    headline = next((block for block, _ in candidates if block.is_headline), None)
    after_headline = [
        (b, repeated)
        for b, repeated in candidates
        if not headline or b.first > headline.first
    ]
    style = _detect_paragraph_style(
        after_headline, PARAGRAPH_FRACTION if headline else 1
    )
    body_containers = {
        block.container for block, _ in after_headline if block.style == style
    }
    body_starts = [
        block.first
        for block, _ in candidates
        if block.container in body_containers or block is headline
    ]

    def is_main_content(block: Block, repeated: bool) -> bool:
        if block is headline or block.container in body_containers:
            return block is headline or block.style == style or not block.is_link
        in_article = (
            block.place > UNMARKED
            or bool(body_starts)
            and body_starts[0] < block.first < body_starts[-1]
        )
        # Table cells often repeat across pages but are still part of the article.
        return (
            in_article
            and not block.is_link
            and (not repeated or block.tag in ("td", "th"))
        )

    return [block for block, repeated in candidates if is_main_content(block, repeated)]


def _detect_paragraph_style(
    blocks: Sequence[tuple[Block, bool]], share: float
) -> int | None:
    """Return the first style whose weighted word count is at least ``share`` of the maximum.

    Words in non-repeated blocks are weighted highest.
    """
    style_scores: Counter[int] = Counter()
    for block, repeated in blocks:
        if block.place > UNMARKED or not block.is_link:
            style_scores[block.style] += (
                0 if block.is_link else block.n_words * (1 if repeated else 10)
            )
    min_score = share * max(style_scores.values(), default=0)
    return next(
        (style for style, score in style_scores.items() if score >= min_score), None
    )
