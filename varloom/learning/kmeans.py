"""K-means clustering of bitset profiles.

Each iteration runs on Spark over all distinct profiles, which stay bit-packed. Clusters are added
one at a time (greedy global k-means): an iteration updates the centres to the cluster means,
evaluates several candidate centres sampled far from them, and keeps the best. Empty clusters are
reinitialised in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.functions.profiles import unpack_profiles
from varloom.session import materialize

INIT_TRIALS = 16
MAX_ITERATIONS = 300

# The fit has converged once at most this fraction of sites would be reassigned to another cluster.
CONVERGENCE_TOLERANCE = 0.002


@dataclass(frozen=True)
class Clustering:
    """The ``centres`` used to assign sites, and the resulting cluster ``sizes`` and ``means``."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray

    @property
    def explained(self) -> float:
        """The uncentred sum of squares explained by the cluster means; higher is better."""
        return float(self.sizes @ (self.means**2).sum(axis=1))

    def placement(self) -> Column:
        """Map ``profile`` to its ``cluster_no`` and ``squared_distance`` to the cluster mean."""
        centres, means = self.centres, self.means

        @F.arrow_udf("cluster_no int, squared_distance double")
        def predict(profiles: pa.Array) -> pa.Array:
            points = unpack_profiles(profiles, centres.shape[1])
            labels = _assign_clusters(points, centres).astype(np.int32)
            squared_distances = ((points - means[labels]) ** 2).sum(axis=1)
            field_names = ["cluster_no", "squared_distance"]
            return pa.StructArray.from_arrays([labels, squared_distances], field_names)

        return predict("profile")


def fit_clusters(
    sites: DataFrame, slots: int, n_clusters: int, seed: int = 0
) -> Clustering:
    """Cluster rows by ``profile`` into non-empty clusters, capped at the distinct profile count.

    Raises ``RuntimeError`` if the fit does not converge.
    """
    profiles = materialize(
        sites.groupBy("profile").agg(F.count("*").alias("weight")), "profiles"
    )
    k = min(n_clusters, profiles.count())
    empty = np.zeros((0, slots))
    if not k:
        return Clustering(empty, np.zeros(0), empty)
    model, seed_points = (
        Clustering(np.zeros((1, slots)), np.zeros(0), np.zeros((1, slots))),
        empty,
    )
    for iteration in range(MAX_ITERATIONS + k):
        needs_cluster = len(model.sizes) < k
        candidates = [
            np.vstack([model.means, point]) for point in seed_points if needs_cluster
        ] or [model.means]
        stats, seed_points = _run_iteration(
            profiles, candidates, model, F.xxhash64(F.lit(seed), F.lit(iteration))
        )
        if (
            not needs_cluster
            and stats[0, :, -1].sum() <= CONVERGENCE_TOLERANCE * model.sizes.sum()
        ):
            return model
        results = map(_build_clustering, candidates, stats)
        model = max(results, key=lambda result: (len(result.sizes), result.explained))
    raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} passes")


def _build_clustering(centres: np.ndarray, tally: np.ndarray) -> Clustering:
    non_empty = tally[:, -2] > 0
    sums = tally[non_empty, :-2]
    sizes = tally[non_empty, -2]
    return Clustering(centres[non_empty], sizes, sums / sizes[:, None])


def _run_iteration(
    profiles: DataFrame,
    candidates: Sequence[np.ndarray],
    model: Clustering,
    salt: Column,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute cluster statistics for each candidate set of centres, and sample new seed points.

    Tasks emit only small partial aggregates. Each seed point is the profile with the smallest
    exponential sampling key, so it is drawn with probability proportional to its weight times its
    squared distance to the nearest current mean. Keys are derived from hashes, which makes the
    sample independent of partitioning.
    """
    slots = model.means.shape[1]
    shape = (len(candidates), len(candidates[0]), slots + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        samples = [(np.inf, None)] * INIT_TRIALS
        for batch in batches:
            points = unpack_profiles(batch["profile"], slots).astype(float)
            weights = batch["weight"].to_numpy()
            prev_labels = _assign_clusters(points, model.centres)
            for total, centres in zip(totals, candidates):
                total += _compute_cluster_stats(points, weights, centres, prev_labels)
            residuals = points - model.means[_assign_clusters(points, model.means)]
            rates = np.maximum(weights * (residuals**2).sum(axis=1), 1e-12)
            sample_keys = (
                batch["waits"].flatten().to_numpy().reshape(-1, INIT_TRIALS).T / rates
            )
            for trial, row in enumerate(sample_keys.argmin(axis=1)):
                if sample_keys[trial, row] < samples[trial][0]:
                    samples[trial] = (
                        sample_keys[trial, row],
                        batch["profile"][row].as_py(),
                    )
        rows = [
            {"cell": cell, "total": total} for cell, total in enumerate(totals.ravel())
        ]
        rows += [
            {"cell": totals.size + trial, "lead": sample}
            for trial, sample in enumerate(samples)
        ]
        sample_type = pa.struct({"time": pa.float64(), "profile": pa.list_(pa.int64())})
        schema = pa.schema(
            {"cell": pa.int64(), "total": pa.float64(), "lead": sample_type}
        )
        yield pa.RecordBatch.from_pylist(rows, schema)

    def draw_exponential(trial: Column) -> Column:
        return -F.log(
            (F.shiftrightunsigned(F.xxhash64(salt, trial, "profile"), 11) + 1) / 2**53
        )

    draws_df = profiles.withColumn(
        "waits", F.transform(F.lit(list(range(INIT_TRIALS))), draw_exponential)
    )
    schema = (
        "cell bigint, total double, lead struct<time: double, profile: array<bigint>>"
    )
    cells = draws_df.mapInArrow(aggregate_partition, schema).groupBy("cell")
    cells = (
        cells.agg(F.sum("total"), F.min("lead")["profile"]).toArrow().sort_by("cell")
    )
    seed_points = unpack_profiles(cells[2][-INIT_TRIALS:].combine_chunks(), slots)
    return cells[1][:-INIT_TRIALS].to_numpy().reshape(shape), seed_points


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    # Quantise the centres so that all sums are exact and every task resolves near-ties identically.
    centres = np.rint(centres * 2**16) / 2**16
    return ((centres**2).sum(axis=1) - 2 * (points @ centres.T)).argmin(axis=1)


def _compute_cluster_stats(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    prev_labels: np.ndarray,
) -> np.ndarray:
    """Return each cluster's weighted profile sum, total weight and newly assigned weight."""
    labels = _assign_clusters(points, centres)
    membership = (np.arange(len(centres))[:, None] == labels) * weights.astype(float)
    return np.column_stack(
        [
            membership @ points,
            membership.sum(axis=1),
            membership @ (labels != prev_labels),
        ]
    )
