"""Tests that models beat their baselines on held-out data without data leakage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests import plain_facts
from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_tables_equal, parametrize_folders, write_tables
from varloom.learning import HELD_OUT_CHROMS
from varloom.learning.accessibility import (
    annotation_principal_components,
    learn_accessibility_clusters,
)
from varloom.learning.frequencies import learn_missing_frequency
from varloom.learning.trait_links import learn_qtl_probability, score_variants
from varloom.sinks.outputs import Outputs
from varloom.sources.tables import Tables

OTHER_POPULATIONS = ["af_afr", "af_eas", "af_eur", "af_sas"]


@pytest.fixture(scope="module")
def two_profiles_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("two"),
        cell_types=[("a",), ("b",)],
        block_variants=[("b", "chr1", pos) for pos in range(1, 10)],
        track_intervals=[("a", "chr1", 0, 9), ("b", "chr1", 0, 3)],
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def build_site_profiles(folder: str, sites: pd.DataFrame) -> np.ndarray:
    covered = plain_facts.covered_sites(folder)
    tracks = plain_facts.cell_types(folder)
    site_keys = list(zip(sites.chrom, sites.pos))
    columns = [
        [site in covered.get(track, ()) for site in site_keys] for track in tracks
    ]
    return np.array(columns, float).T


@parametrize_folders("larger_dir", "largest_dir")
def test_qtl_model_is_calibrated_and_beats_cell_type_count_baseline(spark, folder):
    scored = learn_qtl_probability(spark, folder).toPandas()
    labels = plain_facts.trait_labels(folder)
    assert len(scored) == len(plain_facts.variants(folder))
    assert list(scored.qtl_label) == [
        labels.get(var_id) for var_id in scored.variant_id
    ]
    assert (scored.held_out == scored.chrom.isin(HELD_OUT_CHROMS)).all()
    assert scored.probability.between(0, 1).all()

    labelled = scored.dropna().astype({"qtl_label": bool})
    train_df = labelled[~labelled.held_out]
    test_df = labelled[labelled.held_out]
    assert train_df.probability.mean() == pytest.approx(
        train_df.qtl_label.mean(), abs=0.02
    )
    open_cell_types = pd.Series(
        build_site_profiles(folder, test_df).sum(axis=1), test_df.index
    )
    baseline_auc = area_under_curve(open_cell_types, test_df.qtl_label)
    assert area_under_curve(test_df.probability, test_df.qtl_label) >= baseline_auc


def test_saved_model_scores_new_variants_and_is_unaffected_by_held_out_data(
    spark, awkward_dir, tmp_path
):
    rows = generate_edge_case_tables(seed=1)
    rows["block_variants"] = [row for row in rows["block_variants"] if row[1] != "chr2"]
    outputs = Outputs(spark, tmp_path / "out")
    tables = Tables(spark, awkward_dir)
    learn_qtl_probability(
        spark, write_tables(tmp_path / "tables", **rows), outputs.folder
    )
    assert_tables_equal(
        score_variants(tables["block_variants"], tables, outputs),
        learn_qtl_probability(spark, awkward_dir).drop("qtl_label", "held_out"),
    )


def test_predicted_frequencies_beat_mean_baseline(spark, larger_dir):
    columns = [*OTHER_POPULATIONS, "af_amr"]
    observed = pd.DataFrame(
        {name: plain_facts.best_frequencies(larger_dir, name) for name in columns}
    )
    observed = observed.dropna(subset=OTHER_POPULATIONS).sort_index()
    scored = (
        learn_missing_frequency(spark, larger_dir).toPandas().set_index("variant_id")
    )
    scored = scored.sort_index()
    assert list(scored.index) == list(observed.index)
    assert (
        scored.known_amr.equals(observed.af_amr)
        and scored.predicted_amr.between(0, 1).all()
    )

    def compute_mse(predicted: pd.Series) -> float:
        return ((predicted - observed.af_amr)[scored.held_out] ** 2).mean()

    assert compute_mse(scored.predicted_amr) <= compute_mse(
        observed[OTHER_POPULATIONS].mean(axis=1)
    )


def test_held_out_frequencies_do_not_influence_predictions(
    spark, awkward_dir, tmp_path
):
    rows = generate_edge_case_tables(seed=1)["allele_frequencies"]
    modified_rows = [
        (*row[:6], 0.99, *row[7:]) if row[1] == "chr2" else row for row in rows
    ]
    original_df, modified_df = (
        learn_missing_frequency(spark, folder).drop("known_amr")
        for folder in (
            awkward_dir,
            write_tables(tmp_path, allele_frequencies=modified_rows),
        )
    )
    assert_tables_equal(original_df, modified_df)


@parametrize_folders("awkward_dir", "larger_dir", "two_profiles_dir")
def test_sites_are_assigned_to_nearest_centroid(spark, folder, tmp_path):
    sites = learn_accessibility_clusters(spark, folder, tmp_path).toPandas()
    profiles = build_site_profiles(folder, sites)
    covered = plain_facts.covered_sites(folder)
    open_sites = set().union(
        *(covered.get(track, ()) for track in plain_facts.cell_types(folder))
    )
    assert (
        len(sites) == len(open_sites)
        and (sites.open_cell_types == profiles.sum(axis=1)).all()
    )

    num_distinct = len(np.unique(profiles, axis=0))
    assert set(sites.cluster_no) == set(range(min(num_distinct, 10)))
    assert (
        len(np.unique(np.column_stack([profiles, sites.cluster_no]), axis=0))
        == num_distinct
    )
    centroids = pd.DataFrame(profiles).groupby(sites.cluster_no).mean().to_numpy()
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(sites.squared_distance, distances[sites.index, sites.cluster_no])
    assert (sites.squared_distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95

    stored = Outputs(spark, tmp_path).table("clusters").read().toPandas()
    assert np.allclose(
        stored.pivot(index="cluster_no", columns="track", values="mean"), centroids
    )


@parametrize_folders("awkward_dir", "sample_dir", "two_profiles_dir")
def test_principal_component_variances_match_top_eigenvalues(spark, folder, tmp_path):
    sites = annotation_principal_components(spark, folder, tmp_path).toPandas()
    profiles = build_site_profiles(folder, sites)
    pc_cols = ["pc1", "pc2", "pc3"]
    eigenvalues = [*np.linalg.eigvalsh(np.cov(profiles.T, bias=True))[::-1], 0][:3]
    assert np.allclose(np.cov(sites[pc_cols].T, bias=True), np.diag(eigenvalues))
    num_distinct = len(np.unique(profiles, axis=0))
    assert (
        len(np.unique(np.column_stack([profiles, sites[pc_cols]]), axis=0))
        == num_distinct
    )

    loadings = Outputs(spark, tmp_path).table("component_loadings").read().toPandas()
    assert np.allclose(
        (profiles - loadings["mean"].to_numpy()) @ loadings[pc_cols], sites[pc_cols]
    )


@pytest.mark.parametrize(
    "job",
    [
        learn_qtl_probability,
        learn_missing_frequency,
        learn_accessibility_clusters,
        annotation_principal_components,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
