"""Group near-duplicate documents into connected components by word shingle similarity.

Tensored MinHash LSH (see ``minhash``) buckets the candidates, and every edge is verified against
the full shingle sets. A bucket may hold a third of the corpus, so no step enumerates all its pairs:

1. Deduplicate identical texts into a single node.
2. Pick each bucket's most representative member as its leader, and compare each node with its
   top-ranked leaders.
3. Skip leaders whose followers (the other bucket members) are all in their group already. For the
   rest, use exact filters to find every remaining edge between different groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.errors import InputError
from varloom.functions.profiles import to_list_array
from varloom.llm.frames import (
    StagingTables,
    materialize_table,
    columns_except,
    text_hash_key,
    with_text_udf_columns,
)
from varloom.llm.minhash import (
    PARITY_WORDS,
    LshBanding,
    compute_parity_bitmaps,
    build_shingle_sets,
)
from varloom.operators.components import connected_components
from varloom.operators.joins import join_lookup

# Leaders compared with each node in the first pass. Affects performance only, not the result.
FIRST_LEADERS = 2

_RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle Jaccard similarity is at least ``threshold``.

    The LSH false negative rate is at most ``miss_rate`` at the threshold and much lower above it.
    The defaults require 92 minhashes, giving 253 hash tables with 8 minhashes per key.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-4

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1 or self.miss_rate <= 0:
            raise InputError(f"{self} is out of range")

    def suffices(
        self, overlap: Column, first_size: Column, second_size: Column
    ) -> Column:
        """Check whether the overlap and set sizes meet the threshold, using exact arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        total_size = first_size.cast("long") + second_size
        return (
            overlap.cast("long") * (denominator + numerator) >= total_size * numerator
        )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` per row, based on its full ``text``.

    ``component_id`` is the minimum id in the row's group, and the row with that id is ``kept``.
    Null texts and texts with no words never match. Rows that share an id are evaluated on their own
    texts, so duplicate rows get the same result. Null ids sort last. Other columns are ignored.
    """
    return _compute_duplicate_groups(docs, config).select("doc_id", *_RESULT_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all columns unchanged.

    Rows with the same id and text are deduplicated.
    """
    # Null ids must match each other, so wrap the join key in a struct, which is never null.
    join_key = F.struct("doc_id", "key").alias("identity")
    duplicates = (
        _compute_duplicate_groups(docs, config)
        .where(~F.col("kept"))
        .select(join_key)
        .distinct()
    )
    row = F.struct(*columns_except(docs, [])).alias("row")
    rows = docs.select(row, "doc_id", text_hash_key().alias("key")).select(
        join_key, "row"
    )
    return (
        rows.dropDuplicates(["identity"])
        .join(duplicates, "identity", "left_anti")
        .select("row.*")
    )


def _compute_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select("doc_id", text_hash_key().alias("key"), "text")
    with StagingTables() as tables:
        sketches = tables.store(_compute_minhash_sketches(texts, config), "sketches")
        nodes = (
            sketches.where(F.col("n_shingles") > 0)
            .groupBy("key")
            .agg(F.min("doc_id").alias("doc_id"), F.first("halves").alias("halves"))
        )
        nodes = tables.store(nodes, "nodes")
        leader_pairs = tables.store(
            _rank_bucket_leaders(tables.store(_build_lsh_buckets(nodes), "keys")),
            "followers",
        )
        shingle_sets = tables.store(
            _build_candidate_shingle_sets(texts, leader_pairs, config), "sets"
        )

        initial_pairs = leader_pairs.where(F.col("choice") <= FIRST_LEADERS).select(
            "key", "leader"
        )
        edges = tables.store(
            _verify_candidate_pairs(initial_pairs, shingle_sets, config), "links"
        )
        groups = tables.store(
            connected_components(edges).toDF("key", "group"), "groups"
        )

        prefixes = _build_prefix_index(
            _find_unresolved_nodes(leader_pairs, groups), shingle_sets, config
        )
        prefix_pairs = _find_prefix_candidate_pairs(
            tables.store(prefixes, "prefixes"), config
        )
        cross_edges = tables.store(
            _verify_candidate_pairs(prefix_pairs, shingle_sets, config), "bridges"
        )
        members = _with_group(nodes.select("key", "doc_id"), groups)
        members = tables.store(
            _merge_linked_groups(members, cross_edges, groups), "members"
        )

        component_ids = members.groupBy("group").agg(
            F.min("doc_id").alias("component_id")
        )
        assignments = join_lookup(members, component_ids, ["group"]).select(
            "key", "component_id"
        )
        rows = join_lookup(sketches.drop("halves"), assignments, ["key"])
        rows = rows.withColumn("component_id", F.coalesce("component_id", "doc_id"))
        is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return materialize_table(
            rows.withColumn("kept", is_canonical), "near_duplicates"
        )


def _compute_minhash_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    banding = LshBanding.for_threshold(config.threshold, config.miss_rate)

    def sketch_batch(strings: pa.Array) -> dict:
        shingles, offsets = build_shingle_sets(strings, config.shingle_words)
        half_bands = to_list_array(banding.half_keys(shingles, offsets))
        return {"n_shingles": np.diff(offsets), "halves": half_bands}

    return with_text_udf_columns(
        texts, sketch_batch, "n_shingles long, halves array<long>"
    ).drop("text")


def _build_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(key, typicality, bucket)`` for each pair of a node's shared half-bands.

    Half-bands unique to one node are skipped because they only produce singleton buckets.
    ``typicality`` sums the frequencies of a node's shared half-bands, so the original of many
    edited copies ranks first.
    """
    half_bands = nodes.select("key", F.explode("halves").alias("half"))
    shared_counts = half_bands.groupBy("half").count().where(F.col("count") > 1)
    shared_bands = (
        join_lookup(half_bands, shared_counts, ["half"], "inner")
        .groupBy("key")
        .agg(
            F.sum("count").alias("typicality"),
            F.sort_array(F.collect_list("half")).alias("all"),
        )
        .select("*", F.posexplode("all").alias("place", "first"))
    )
    second_half = F.explode(F.slice("all", F.col("place") + 2, F.size("all")))
    pairs = shared_bands.select(
        "key", "typicality", "first", second_half.alias("second")
    )
    return pairs.select(
        "key", "typicality", F.xxhash64("first", "second").alias("bucket")
    )


def _rank_bucket_leaders(entries: DataFrame) -> DataFrame:
    """Return each node's bucket leaders as ``(key, leader, choice)``, with ``choice`` 1 the best."""
    leader = F.max(F.struct("typicality", "key")).alias("best")
    buckets = entries.groupBy("bucket").agg(leader, F.count("*").alias("size"))
    collisions = join_lookup(
        entries, buckets.where(F.col("size") > 1), ["bucket"], "inner"
    )
    pairs = (
        collisions.where(F.col("key") != F.col("best.key"))
        .groupBy("key", "best")
        .count()
    )
    # Rank the leader with the highest typicality first, then the rest by shared bucket count.
    node_window = Window.partitionBy("key")
    pairs = pairs.withColumn(
        "central", F.col("best") == F.max("best").over(node_window)
    )
    rank = F.row_number().over(
        node_window.orderBy(*map(F.desc, ("central", "count", "best")))
    )
    return pairs.select("key", F.col("best.key").alias("leader"), rank.alias("choice"))


def _build_candidate_shingle_sets(
    texts: DataFrame, leader_pairs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(key, shingles, parity)`` for nodes that share a bucket with another node."""

    def shingle_batch(strings: pa.Array) -> dict:
        shingles, offsets = build_shingle_sets(strings, config.shingle_words)
        parity = to_list_array(compute_parity_bitmaps(shingles, offsets))
        return {
            "shingles": pa.ListArray.from_arrays(offsets, shingles),
            "parity": parity,
        }

    candidate_keys = leader_pairs.select(
        F.explode(F.array("key", "leader")).alias("key")
    ).distinct()
    candidate_texts = (
        texts.select("key", "text")
        .dropDuplicates(["key"])
        .join(candidate_keys, "key", "inner")
    )
    schema = "shingles array<long>, parity array<long>"
    return with_text_udf_columns(candidate_texts, shingle_batch, schema).drop("text")


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.toDF("a", "b")
    shingle_sets = shingle_sets.select("key", "shingles")
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs, shingle_sets.toDF(side, f"of_{side}"), [side], "inner"
        )
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.where(config.suffices(overlap, F.size("of_a"), F.size("of_b"))).select(
        "a", "b"
    )


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return join_lookup(rows, groups, ["key"]).withColumn(
        "group", F.coalesce("group", "key")
    )


def _merge_linked_groups(
    members: DataFrame, edges: DataFrame, groups: DataFrame
) -> DataFrame:
    """Merge groups connected by edges ``(a, b)`` and return ``members`` with updated groups."""
    for side in ("a", "b"):
        joined = join_lookup(edges, groups.toDF(side, "group"), [side])
        edges = joined.withColumn(side, F.coalesce("group", side)).drop("group")
    merged = join_lookup(
        members, connected_components(edges).toDF("group", "union"), ["group"]
    )
    return merged.withColumn("group", F.coalesce("union", "group")).drop("union")


def _find_unresolved_nodes(leader_pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``(key, group)`` for leaders and followers that may still have undiscovered edges."""
    leaders = leader_pairs.select(
        F.col("leader").alias("key"), "leader", F.lit(0)
    ).distinct()
    members = _with_group(leader_pairs.union(leaders), groups).withColumn(
        "group", F.xxhash64("group")
    )
    has_unchecked_pairs = (F.count("*") > 2) | (F.max("choice") > FIRST_LEADERS)
    is_unresolved = has_unchecked_pairs & (F.min("group") != F.max("group"))
    unresolved_leaders = (
        members.groupBy("leader").agg(is_unresolved.alias("divided")).where("divided")
    )
    unresolved_nodes = join_lookup(members, unresolved_leaders, ["leader"], "left_semi")
    return unresolved_nodes.select("key", "group").distinct()


def _build_prefix_index(
    unresolved_nodes: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Index the shingles that could be the rarest one a node shares with a match in another group.

    ``rest`` counts the shingle and all more frequent ones in the node, giving an upper bound on the
    overlap. Shingles found in only one group are excluded, as they cannot add to that overlap.
    """
    size = F.size("shingles").alias("size")
    shingle = F.explode("shingles").alias("shingle")
    entries = unresolved_nodes.join(shingle_sets, "key").select(
        "key", "group", size, shingle
    )
    spans_groups = F.min("group") != F.max("group")
    frequencies = entries.groupBy("shingle").agg(
        F.count("*").alias("uses"), spans_groups.alias("spread")
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("uses"), "shingle")
    )
    return (
        join_lookup(entries, frequencies.where("spread"), ["shingle"], "inner")
        .select("shingle", "key", "group", "size", max_overlap.alias("rest"))
        .where(config.suffices(F.col("rest"), F.col("rest"), F.col("size")))
        .join(shingle_sets.select("key", "parity"), "key")
    )


def _find_prefix_candidate_pairs(
    prefixes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return cross-group node pairs that pass the prefix, positional and parity bitmap filters.

    See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008.
    Pairs within a shingle's largest group are never generated, even as intermediate join rows.
    """
    group_sizes = prefixes.groupBy("shingle", "group").count()
    largest_groups = group_sizes.groupBy("shingle").agg(
        F.max(F.struct("count", "group")).alias("largest")
    )
    entries = join_lookup(prefixes, largest_groups, ["shingle"], "inner").select(
        "shingle",
        (F.col("group") == F.col("largest.group")).alias("inside"),
        F.struct("key", "group", "size", "rest", "parity").alias("large"),
    )
    probe_flags = F.when(F.col("inside"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    size = F.col("large.size")
    max_overlap = F.col("large.rest")
    probes = entries.where(config.suffices(max_overlap, size, size)).select(
        "shingle", F.explode(probe_flags).alias("inside"), F.col("large").alias("small")
    )
    hamming_terms = (
        f"bit_count(small.parity[{n}] ^ large.parity[{n}])" for n in range(PARITY_WORDS)
    )
    bitmap_bound = (F.col("small.size") + size - F.expr(" + ".join(hamming_terms))) / 2
    return (
        probes.join(entries, ["shingle", "inside"])
        .where(
            (F.col("small.group") != F.col("large.group"))
            & (F.col("small.size") <= size)
        )
        .where(
            config.suffices(
                F.least("small.rest", max_overlap), F.col("small.size"), size
            )
        )
        .where(config.suffices(bitmap_bound, F.col("small.size"), size))
        .select(F.least("small.key", "large.key"), F.greatest("small.key", "large.key"))
        .distinct()
    )
