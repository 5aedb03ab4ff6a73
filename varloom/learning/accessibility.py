"""K-means clustering and PCA of chromatin accessibility across cell types.

A site's *profile* is a binary vector with a 1 for each cell type whose open chromatin covers it.
Many sites share a profile, so models are fitted on the distinct profiles, weighted by site count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.functions.profiles import count_slots, unpack_profiles
from varloom.learning.kmeans import fit_clusters
from varloom.operators.cooccurrence import compute_cooccurrence_matrix
from varloom.operators.names import create_local_df
from varloom.schema import SITE_COLUMNS
from varloom.session import materialize, run_concurrently
from varloom.sinks.outputs import Outputs
from varloom.sources.tables import Tables

# Components whose variance does not exceed this threshold are numerical noise and are zeroed.
MIN_VARIANCE = 1e-13


def learn_accessibility_clusters(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    clusters: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster open sites by profile with k-means, and write each cluster's size and mean."""
    tables = Tables(spark, tables_dir)
    tracks = tables.cell_types
    sites = materialize(
        tables.coverage(tracks).covered(tables["block_variants"]), "profiles"
    )
    model = fit_clusters(sites, len(tracks), clusters, seed)

    cluster_rows = [
        (cluster_no, int(size), track, float(mean))
        for cluster_no, (size, mean_profile) in enumerate(zip(model.sizes, model.means))
        for track, mean in zip(tracks, mean_profile)
    ]
    schema = "cluster_no int, sites bigint, track string, mean double"
    Outputs(spark, output).table("clusters").write(
        create_local_df(spark, cluster_rows, schema).coalesce(1)
    )
    return sites.select(
        *SITE_COLUMNS,
        count_slots(len(tracks)).alias("open_cell_types"),
        model.placement().alias("placed"),
    ).select(*SITE_COLUMNS, "open_cell_types", "placed.*")


def annotation_principal_components(
    spark: SparkSession, tables_dir: str, output: str | None = None, components: int = 3
) -> DataFrame:
    """Project every site, open or not, onto the top principal components of the profiles.

    Uses the exact covariance matrix. Writes per-track means and loadings, and component variances.
    """
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output)
    tracks = tables.cell_types
    sites = materialize(
        tables.coverage(tracks).profiles(tables["block_variants"], SITE_COLUMNS),
        "profiles",
    )
    cooccurrence, site_count = compute_cooccurrence_matrix(sites, len(tracks))
    moments = cooccurrence / max(site_count, 1)
    mean = moments.diagonal()
    variances, loadings = _top_principal_components(
        moments - np.outer(mean, mean), components
    )

    score_cols = [f"pc{i}" for i in range(1, components + 1)]
    loadings_df = create_local_df(
        spark,
        zip(tracks, mean.tolist(), *loadings.T.tolist()),
        ", ".join(
            ["track string", *(f"{name} double" for name in ("mean", *score_cols))]
        ),
    )
    variances_df = create_local_df(
        spark, zip(score_cols, variances.tolist()), "component string, variance double"
    )
    run_concurrently(
        spark,
        lambda: outputs.table("component_loadings").write(loadings_df.coalesce(1)),
        lambda: outputs.table("component_variances").write(variances_df.coalesce(1)),
    )
    return sites.select(
        *SITE_COLUMNS,
        count_slots(len(tracks)).alias("open_cell_types"),
        _projection(mean, loadings, score_cols).alias("scores"),
    ).select(*SITE_COLUMNS, "open_cell_types", "scores.*")


def _top_principal_components(
    covariance: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` variances and unit eigenvectors (as columns), zero-padded to ``k``."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    variances = np.zeros(k)
    loadings = np.zeros((len(covariance), k))
    for i, (eigenvalue, eigenvector) in enumerate(
        zip(eigenvalues[::-1][:k], eigenvectors.T[::-1])
    ):
        if eigenvalue > MIN_VARIANCE:
            variances[i] = eigenvalue
            loadings[:, i] = eigenvector * np.sign(
                eigenvector[np.abs(eigenvector).argmax()]
            )
    return variances, loadings


def _projection(
    mean: np.ndarray, loadings: np.ndarray, score_cols: list[str]
) -> Column:
    @F.arrow_udf(", ".join(f"{name} double" for name in score_cols))
    def project(profiles: pa.Array) -> pa.Array:
        # Summing by track gives equal profiles bit-identical scores; a matrix product may not.
        site_idx, slot_idx = np.nonzero(unpack_profiles(profiles, len(mean)))
        scores = [
            np.bincount(site_idx, loading[slot_idx], len(profiles)) - mean @ loading
            for loading in loadings.T
        ]
        return pa.StructArray.from_arrays(scores, score_cols)

    return project("profile")
