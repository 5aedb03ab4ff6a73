"""Tests for greedy selection and random sampling against sequential reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

from tests import plain_facts
from tests.support import parametrize_folders, to_sorted_rows, write_tables
from varloom.analysis import regulation, traits
from varloom.analysis.shortlists import clump_lead_variants, greedy_cell_type_panel
from varloom.analysis.tracks import cell_type_tree
from varloom.analysis.traits import matched_control_variants
from varloom.operators.clumping import with_lead_variants
from varloom.operators.components import connected_components
from varloom.operators.names import create_local_df

parametrize_all_datasets = parametrize_folders("awkward_dir", "sample_dir", "empty_dir")


def brute_force_clump(candidates: list[tuple], radius: int) -> list[tuple]:
    pending, assigned = (
        sorted(candidates, key=lambda row: (-row[4], row[2], row[3])),
        [],
    )
    while pending:
        lead = pending[0]
        clump = [
            row
            for row in pending
            if row[:2] == lead[:2] and abs(row[2] - lead[2]) <= radius
        ]
        assigned += [(*row, lead[2], lead[3], row == lead) for row in clump]
        pending = [row for row in pending if row not in clump]
    return sorted(assigned)


@parametrize_all_datasets
def test_lead_variants_match_brute_force_clumping(spark, folder):
    sql = f"""SELECT block_id, chrom, pos, variant_id, max(evidence_score)
        FROM block_variants JOIN {plain_facts.EVIDENCE_SQL} USING (variant_id)
        WHERE evidence_score BETWEEN 0.5 AND 1 AND chrom IS NOT NULL AND pos IS NOT NULL
        GROUP BY ALL"""
    expected = brute_force_clump(plain_facts.select(folder, sql), 5_000)
    assert to_sorted_rows(clump_lead_variants(spark, folder)) == expected


def test_lead_variants_are_exact_when_dependency_chains_exceed_margin(spark):
    rng = random.Random(5)
    rows = [("b", "chr1", pos, f"v{pos}", pos / 1000) for pos in range(1, 150, 3)]
    rows += [
        ("b", "chr2", pos, f"v{pos}", rng.choice([0.5, 0.7]))
        for pos in range(-20, 100, 2)
    ]
    schema = (
        "block_id string, chrom string, pos bigint, variant_id string, score double"
    )
    actual = with_lead_variants(
        create_local_df(spark, rows, schema), "score", 4, 6, margin_reaches=2
    )
    assert to_sorted_rows(actual) == [row[:-1] for row in brute_force_clump(rows, 4)]


@parametrize_all_datasets
def test_cell_type_panel_matches_greedy_max_coverage(spark, folder):
    labels = plain_facts.trait_labels(folder)
    covered = plain_facts.covered_variants(folder)
    targets = {
        variant for variant in plain_facts.variants(folder) if labels.get(variant[2])
    }
    tracks, uncovered, expected = plain_facts.cell_types(folder), set(targets), []
    while len(expected) < 10 and any(covered[track] & uncovered for track in tracks):
        best_track = max(tracks, key=lambda track: len(covered[track] & uncovered))
        gain, uncovered = (
            len(covered[best_track] & uncovered),
            uncovered - covered[best_track],
        )
        total = len(targets) - len(uncovered)
        expected.append(
            (len(expected) + 1, best_track, gain, total, total / len(targets))
        )
    assert to_sorted_rows(greedy_cell_type_panel(spark, folder)) == expected


@parametrize_all_datasets
def test_cell_type_tree_matches_complete_linkage(spark, folder):
    sites = plain_facts.covered_sites(folder)
    clusters = {
        track: [track] for track in plain_facts.cell_types(folder) if track in sites
    }
    similarity = {
        (a, b): plain_facts.jaccard(sites[a], sites[b])
        for a, b in product(clusters, clusters)
    }

    def min_similarity(pair: tuple[str, str]) -> float:
        return min(
            similarity[members]
            for members in product(clusters[pair[0]], clusters[pair[1]])
        )

    expected = []
    while len(clusters) > 1:
        a, b = max(combinations(clusters, 2), key=min_similarity)
        expected.append(
            (
                len(expected) + 1,
                a,
                b,
                min_similarity((a, b)),
                len(clusters[a] + clusters[b]),
            )
        )
        clusters[a] += clusters.pop(b)
    assert to_sorted_rows(cell_type_tree(spark, folder)) == expected


@parametrize_all_datasets
def test_controls_are_matched_by_stratum_without_replacement(spark, folder):
    labels = plain_facts.trait_labels(folder)
    frequency = plain_facts.best_frequencies(folder, "af")
    in_element = plain_facts.covered_variants(folder, "regulatory_elements", "'any'")[
        "any"
    ]
    bin_edges = (0.001, 0.01, 0.05, 0.2)
    stratum = {
        v: (v[0], sum(edge <= frequency[v[2]] for edge in bin_edges), v in in_element)
        for v in plain_facts.variants(folder)
        if v[2] in frequency
    }
    cases = {variant for variant in stratum if labels.get(variant[2])}

    sampled = to_sorted_rows(matched_control_variants(spark, folder))
    assert [row[:5] for row in sampled] == sorted(
        (*case, *stratum[case][1:]) for case in cases
    )
    pairs = [
        (row[:3], (row[0], *row[5:])) for row in sampled if row[5:] != (None, None)
    ]
    assert all(stratum[case] == stratum[control] for case, control in pairs)
    assert len({control for _, control in pairs} - cases) == len(pairs)
    max_pairs = Counter(map(stratum.get, cases)) & Counter(
        map(stratum.get, stratum.keys() - cases)
    )
    assert Counter(stratum[case] for case, _ in pairs) == max_pairs


def test_control_sampling_is_deterministic_and_uniform_by_position(
    spark, tmp_path, monkeypatch
):
    positions = range(1, 4_001)
    folder = write_tables(
        tmp_path,
        block_variants=[("b", "chr1", pos, f"v{pos}") for pos in positions],
        allele_frequencies=[(f"v{pos}", "chr1", 1, 2, 0.5) for pos in positions],
        rsid_crosswalk=[("rs1", f"v{pos}") for pos in positions[::10]],
        regulatory_evidence=[("rs1", False, False, True)],
    )
    sampled = to_sorted_rows(matched_control_variants(spark, folder))
    quartile_counts = Counter((row[5] - 1) // 1_000 for row in sampled)
    assert all(70 <= quartile_counts[quartile] <= 130 for quartile in range(4))
    for num_tasks in (1, 7):
        monkeypatch.setattr(
            traits, "tasks_for", lambda table, num_tasks=num_tasks: num_tasks
        )
        assert to_sorted_rows(matched_control_variants(spark, folder)) == sampled


def test_prefix_filter_limits_enhancer_link_candidates_in_dense_region(spark, tmp_path):
    rng = random.Random(3)
    names = [f"cell{number}" for number in range(70)]
    common, rare = names[:4], names[4:]
    starts = range(0, 60_000, 100)
    cells = {start: {*rng.sample(common, 2), *rng.sample(rare, 3)} for start in starts}
    cells |= {start: {*cells[start - 100], rng.choice(rare)} for start in starts[1::10]}
    folder = write_tables(
        tmp_path,
        cell_types=zip(names),
        track_intervals=[
            (name, "chr1", pos, pos + 5) for pos in starts for name in cells[pos]
        ],
        regulatory_elements=[
            ("chr1", pos, pos + 50, "", "", "dELS" if pos % 200 else "PLS")
            for pos in starts
        ],
    )
    expected = [
        (
            "chr1",
            a,
            a + 50,
            b,
            b + 50,
            num_shared,
            num_shared / len(cells[a] | cells[b]),
        )
        for a, b in product(starts[::2], starts[1::2])
        if (num_shared := len(cells[a] & cells[b]))
        >= max(3, len(cells[a] | cells[b]) / 2)
    ]
    assert (
        to_sorted_rows(regulation.link_enhancers_to_promoters(spark, folder))
        == expected
    )

    rows = [
        ("chr1", pos, pos, pos % 200 == 0, list(map(names.index, cells[pos])))
        for pos in starts
    ]
    schema = "chrom string, start_pos long, end_pos long, is_promoter boolean, cells array<int>"
    prefixes = regulation.explode_prefix_cells(
        create_local_df(spark, rows, schema), len(names), 3, 0.5
    )
    num_candidates = (
        prefixes.where("is_promoter")
        .join(prefixes.where("NOT is_promoter"), "cell")
        .count()
    )
    assert num_candidates < 0.2 * (len(starts) / 2) ** 2


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1_000, node) for node in range(1_001, 1_100)]
    edges = create_local_df(
        spark, [*chain, *star, (2_000, 2_001), (3_000, 3_000)], "a int, b int"
    )
    grouped = connected_components(edges).groupBy("component")
    components = grouped.agg({"node": "collect_list"}).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == [
        list(range(151)),
        list(range(1_000, 1_100)),
        [2_000, 2_001],
    ]
