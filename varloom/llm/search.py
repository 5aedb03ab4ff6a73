"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks of bounded size, and a task processes one
block of each. It builds an inverted index for both, accumulates each term's weighted postings in a
dense score matrix, and selects the top k with ``np.partition``. Per-block results are then merged.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.errors import InputError
from varloom.llm.texts import mark_run_starts

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 4096

# Number of queries scored at once, chosen so that the score matrix fits in the CPU cache.
_TILE_QUERIES = 32

# A posting list covering at least 1/N of the rows is faster to accumulate as a dense vector.
_DENSE_THRESHOLD_DIVISOR = 8


class Postings(NamedTuple):
    """Row indices and weights for one term. If ``rows`` is None, ``weights`` covers all rows."""

    rows: np.ndarray | None
    weights: np.ndarray


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize components as ``floor(scale * x)`` and return ``(vec_id, terms)``, omitting zeros.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = F.col("embedding").cast("array<double>")

    def to_entry(value: Column, term: Column) -> Column:
        return F.struct(term.alias("term"), F.floor(value * scale).alias("weight"))

    terms = F.filter(F.transform(vector, to_entry), lambda entry: entry["weight"] != 0)
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return embeddings.where(is_finite).select("vec_id", terms.alias("terms"))


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top candidates per query.

    Both inputs have ``vec_id`` and ``terms``, an array of integer ``(term, weight)`` with unique
    terms. Missing terms have weight 0, so vectors may be empty or differ in length. A query never
    matches its own id, and ties go to the smaller id. Rows with a null id or null terms are
    dropped. Candidates with duplicate ids are ranked separately, while queries with duplicate ids
    share one ranking. Scores wrap around on 64-bit overflow. Other columns are ignored.
    """
    if k < 1:
        raise InputError("k must be at least 1")
    queries, candidates = (
        df.select(F.col("vec_id").cast("long"), "terms").dropna()
        for df in (queries, candidates)
    )
    n_query_blocks = max(math.ceil(queries.count() / query_block), 1)
    n_candidate_blocks = max(math.ceil(candidates.count() / candidate_block), 1)

    def group_by_blocks(
        df: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
    ):
        block_id = F.pmod(F.hash("vec_id", "terms"), F.lit(hash_axis[1]))
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(replica_axis[1] - 1)))
        renamed = df.select(
            F.col("vec_id").alias("id"), F.col("terms").alias("entries"), block_id
        )
        replicated = renamed.toDF("id", "entries", hash_axis[0]).withColumn(
            replica_axis[0], replica_id
        )
        return replicated.groupBy("across", "down")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table.sort_by("id"), k)

    block_matches = (
        group_by_blocks(
            queries, ("across", n_query_blocks), ("down", n_candidate_blocks)
        )
        .cogroup(
            group_by_blocks(
                candidates, ("down", n_candidate_blocks), ("across", n_query_blocks)
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = block_matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    matches = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        query_vectors, candidate_vectors = (
            table["entries"].combine_chunks() for table in (queries, candidates)
        )
        query_ids = queries["id"].to_numpy()
        candidate_ids = candidates["id"].to_numpy()
        score_dtype = _select_score_dtype(query_vectors, candidate_vectors)
        index = _build_inverted_index(candidate_vectors, score_dtype)
        for start in range(0, len(queries), _TILE_QUERIES):
            tile = slice(start, start + _TILE_QUERIES)
            scores = np.zeros((len(query_ids[tile]), len(candidate_ids)), score_dtype)
            for term, query_postings in _build_inverted_index(
                query_vectors[tile], score_dtype
            ).items():
                if term in index:
                    _accumulate_term_scores(scores, query_postings, index[term])
            rows, columns = _top_k_indices(
                scores, query_ids[tile, None] == candidate_ids, k
            )
            matches.append(
                [query_ids[tile][rows], candidate_ids[columns], scores[rows, columns]]
            )
    return pa.table(
        list(np.concatenate(matches, axis=1)), ["query_id", "vec_id", "score"]
    )


def _to_coo_arrays(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, weights = (
        field.fill_null(0).to_numpy() for field in vectors.flatten().flatten()
    )
    lengths = pc.list_value_length(vectors).to_numpy()
    return np.repeat(np.arange(len(vectors)), lengths), terms, weights


def _select_score_dtype(*vector_arrays: pa.ListArray) -> type:
    """Return the narrowest integer dtype that fits the Cauchy-Schwarz bound on the scores."""
    bound = 1.0
    for rows, _, weights in map(_to_coo_arrays, vector_arrays):
        bound *= math.sqrt(np.bincount(rows, weights.astype(float) ** 2).max(initial=1))
    return next(
        (dtype for dtype in (np.int16, np.int32) if bound < np.iinfo(dtype).max),
        np.int64,
    )


def _build_inverted_index(
    vectors: pa.ListArray, weight_dtype: type
) -> dict[int, Postings]:
    rows, terms, weights = _to_coo_arrays(vectors)
    order = np.argsort(terms, kind="stable")
    rows = rows[order]
    terms = terms[order]
    weights = weights[order].astype(weight_dtype)
    run_starts = np.flatnonzero(mark_run_starts(terms)).tolist()
    index = {}
    for start, end in zip(run_starts, [*run_starts[1:], len(terms)]):
        postings = Postings(rows[start:end], weights[start:end])
        if (end - start) * _DENSE_THRESHOLD_DIVISOR >= len(vectors):
            postings = Postings(None, np.zeros(len(vectors), weight_dtype))
            postings.weights[rows[start:end]] = weights[start:end]
        index[int(terms[start])] = postings
    return index


def _accumulate_term_scores(
    scores: np.ndarray, queries: Postings, candidates: Postings
) -> None:
    """Add one term's contribution to the score of each query-candidate pair that shares it."""
    if queries.rows is not None and candidates.rows is not None:
        indexer = np.ix_(queries.rows, candidates.rows)
    else:
        indexer = tuple(
            slice(None) if p.rows is None else p.rows for p in (queries, candidates)
        )
    scores[indexer] += np.multiply.outer(queries.weights, candidates.weights)


def _top_k_indices(
    scores: np.ndarray, excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of each row's top ``k`` non-excluded scores; ties go to the lower column."""
    scores[excluded] = np.iinfo(scores.dtype).min
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, kth, None]
    rows, columns = np.nonzero((scores >= threshold) & ~excluded)
    order = np.lexsort((columns, scores[rows, columns] == threshold[rows, 0], rows))
    selected = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[selected], columns[selected]
