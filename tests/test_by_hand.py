"""Small synthetic edge cases (ties, nulls and boundaries) with hand-computed expected results.

These are independent of each job's reference SQL, so they catch mistakes that the SQL and the
implementation share.
"""

from __future__ import annotations

from math import inf, log, log10, nan
from typing import NamedTuple

import pytest

from tests.support import to_sorted_rows, run_jobs_concurrently, write_tables
from varloom.cli import all_jobs

T, F = True, False


class JobTestCase(NamedTuple):
    tables: dict[str, list[tuple]]
    expected: list[tuple]
    columns: str = ""


def make_variant_rows(
    *positions: int | None, block: str = "b", chrom: str = "c"
) -> list[tuple]:
    """Build a variant list row with a standard ID for an A>C substitution at each position."""
    return [(block, chrom, pos, f"{chrom}_{pos}_A_C", "A", "C") for pos in positions]


def v(pos: int) -> str:
    return f"c_{pos}_A_C"


def element(start: int, end: int, label: str | None = "CA") -> tuple:
    return "c", start, end, None, None, label


def af(
    variant_id: str | None, overall_af: float | None, *population_afs: float | None
) -> tuple:
    return variant_id, "c", None, None, overall_af, *population_afs


def score(pos: int, value: float | None, transcript: str | None = "t") -> tuple:
    return "c", pos, "A", "C", transcript, None, value


def make_landing_rows(path: str, *lines: str) -> list[tuple]:
    return [(f"d/{path}", line_no, line) for line_no, line in enumerate(lines, 1)] or [
        (f"d/{path}", 0)
    ]


CELLS = {"cell_types": [("x",), ("y",)]}
CASES = {
    "annotate_rsids": JobTestCase(
        {
            "block_variants": make_variant_rows(1, 1, 2, 3),
            "rsid_crosswalk": [
                *(
                    (rsid, v(1))
                    for rsid in ("rs10", "rs9", "rs09", "rs9", "RS1", "rs2 ")
                ),
                ("rs09", "unlisted"),
                ("rs5", v(2)),
                ("rs5", None),
            ],
        },
        [
            (v(1), ["rs09", "rs9", "rs10"], "rs09", T),
            (v(2), ["rs5"], "rs5", F),
            (v(3), [], None, F),
        ],
    ),
    "block_annotation_rollup": JobTestCase(
        {
            **CELLS,
            "block_variants": make_variant_rows(1, 2, 2)
            + make_variant_rows(2, None, block="other"),
            "track_intervals": [("x", "c", 1, 2), ("y", "c", 1, 9), ("UCE", "c", 0, 1)],
            "regulatory_elements": [element(0, 2, None)],
            "missense_scores": [score(1, 1.0), score(2, 1.5)],
        },
        [
            ("block", "c", "b", 2, 1, 1, 2, 1),
            ("block", "c", "other", 1, 1, 0, 1, 0),
            ("chrom", "c", "*", 2, 1, 1, 2, 1),
            ("genome", "*", "*", 2, 1, 1, 2, 1),
        ],
    ),
    "block_element_flags": JobTestCase(
        {
            "block_variants": make_variant_rows(0, 10, 20),
            "regulatory_elements": [
                *(
                    element(*bounds)
                    for bounds in ((9, 12), (10, 19), (12, 20), (15, 15))
                ),
                element(10, 19, "TF"),
                element(11, 12, "ca"),
            ],
        },
        [(10, 19, T, T), (11, 12, F, F)],
        "start_pos end_pos ca tf",
    ),
    "block_spans": JobTestCase(
        {
            "ld_blocks": [("c", 4, 9)],
            "block_variants": [
                *make_variant_rows(5, 9, 9, 0, block="c_4_9"),
                *make_variant_rows(7, block="c_4_9", chrom="d"),
            ]
            + make_variant_rows(3),
        },
        [
            ("b", "c", 2, 3, 1, 1, F, F),
            ("c_4_9", "c", 4, 9, 3, 2, T, T),
            ("c_4_9", "d", 6, 7, 1, 1, T, F),
        ],
    ),
    "cell_type_specific_variants": JobTestCase(
        {
            **CELLS,
            "block_variants": make_variant_rows(1, 2, 3, 4),
            "track_intervals": [
                ("x", "c", 0, 2, None, 5.0),
                ("x", "c", 0, 1, None, nan),
                ("y", "c", 1, 3, None, None),
                ("RoCC", "c", 2, 4),
                ("other", "c", 0, 4, None, 9.0),
            ],
        },
        [("c", 1, v(1), "x", 5.0, F), ("c", 3, v(3), "y", None, T)],
    ),
    "check_input_files": JobTestCase(
        {
            "landed_lines": make_landing_rows("adult/Fetal.bed", "é", "")
            + make_landing_rows("elements/elements.bed")
        },
        [
            ("d/adult/Fetal.bed", F, 2, 4, "ok"),
            ("d/conservation/RoCC.bed.gz", T, 0, 0, "missing"),
            ("d/conservation/UCE.bed.gz", T, 0, 0, "missing"),
            ("d/elements/elements.bed", T, 0, 0, "empty"),
            ("d/evidence/evidence.tsv", T, 0, 0, "missing"),
            ("d/fetal/Fetal.bed", T, 0, 0, "missing"),
            ("d/manifest/blocks.bed", T, 0, 0, "missing"),
            ("d/missense/scores.tsv.gz", T, 0, 0, "missing"),
        ],
    ),
    "consensus_open_regions": JobTestCase(
        {
            **CELLS,
            "track_intervals": [
                *[("x", "c", 0, 5)] * 2,
                ("y", "c", 5, 600_000),
                ("x", "c", 600_000, 600_001),
                ("y", "c", 600_002, 600_003),
                ("y", "c", 600_001, 600_001),
                ("RoCC", "c", 0, 700_000),
            ],
        },
        [("c", 0, 600_001, 4, 2), ("c", 600_002, 600_003, 1, 1)],
    ),
    "convert_evidence": JobTestCase(
        {
            "landed_lines": make_landing_rows(
                "evidence/evidence.tsv",
                "QTL\trsid\tranking\tscore",
                "TRUE\trs1\t7\t1e-1",
                "\trs2\t\t",
                "n/a\trs3\t1a\t0",
                "true\trs4\t1a\t.5",
                "true\trs5",
            )
        },
        [("rs1", None, T, "7", 0.1), ("rs2", None, None, None, None)],
        "rsid chip qtl evidence_rank evidence_score",
    ),
    "convert_missense": JobTestCase(
        {
            "landed_lines": make_landing_rows(
                "missense/scores.tsv.gz",
                *"###",
                "POS\t#CHROM\tALT\tREF\tam_pathogenicity",
                "007\tc\tC\tA\t0.5",
                "\tc\tC\tA\t",
                "-7\tc\tC\tA\t0.5",
            )
        },
        [("c", None, "A", "C", None, None), ("c", 7, "A", "C", 0.5, v(7))],
    ),
    "edge_label_loss": JobTestCase(
        {
            "block_variants": make_variant_rows(10, 15, 20),
            "regulatory_elements": [
                element(9, 15, "PLS"),
                element(14, 20, "TF"),
                element(14, 19, "TF"),
                element(0, 99, "other"),
            ],
        },
        [(10, "PLS", T), (15, "PLS", F), (20, "TF", T)],
        "pos ccre_label loses_all",
    ),
    "element_cell_type_activity": JobTestCase(
        {
            **CELLS,
            "regulatory_elements": [
                element(10, 20),
                element(10, 20, "TF"),
                element(30, 40),
            ],
            "track_intervals": [
                ("y", "c", 0, 14),
                ("x", "c", 16, 19),
                ("x", "c", 17, 30),
                ("RoCC", "c", 39, 50),
                ("UCE", "c", 0, 50),
            ],
        },
        [("c", 10, 20, 2, "x", 4, 0), ("c", 30, 40, 0, None, 0, 1)],
    ),
    "element_variant_sets": JobTestCase(
        {
            "block_variants": make_variant_rows(8, 9, 10, 10, 11),
            "regulatory_elements": [element(8, 11), element(9, 11)],
            "allele_frequencies": [af(v(9), 0.005), af(v(9), 2.0), af(v(11), 0.01)],
        },
        [("c", 8, 11, 2, [v(9), v(10)], 0.005 + 1e-7)],
    ),
    "evidence_by_label": JobTestCase(
        {
            "block_variants": make_variant_rows(1, 2, 3),
            "regulatory_elements": list(
                map(element, (0, 0, 0), (2, 1, 3), ("odd", "odd", None))
            ),
            "rsid_crosswalk": [("rs1", v(1)), ("rs2", v(2)), (None, v(3))],
            "regulatory_evidence": [
                ("rs1", T, F, F),
                ("rs1", F, F, T),
                ("rs2",),
                (None, T, T, T),
            ],
        },
        [("none", 1, 0, 0, 0, 0, 0, None), ("odd", 2, 2, 1, 0, 1, 0, 0.5)],
    ),
    "frequency_spectrum_by_label": JobTestCase(
        {
            "block_variants": make_variant_rows(1, 2, 3, 4, 5),
            "regulatory_elements": [element(0, 4)],
            "allele_frequencies": [
                af(v(pos), freq) for pos, freq in enumerate((1.0, 0.001, 0.05, -1.0), 1)
            ],
        },
        [
            *(
                ("CA", freq_class, 1, 0.25)
                for freq_class in ("absent", "common", "rare", "unknown")
            ),
            ("none", "unknown", 1, 1.0),
        ],
    ),
    "identifier_clusters": JobTestCase(
        {
            "rsid_crosswalk": [
                *zip("112233", "zmmbbB"),
                ("z", "alone"),
                (None, "x"),
                ("4", None),
            ]
        },
        [
            ("B", "B", 4, 3),
            ("alone", "alone", 1, 1),
            *((variant_id, "B", 4, 3) for variant_id in "bmz"),
        ],
    ),
    "indel_span_overlaps": JobTestCase(
        {
            "block_variants": [
                ("b", "c", 10, "id", "ACG", "A"),
                *make_variant_rows(10),
            ],
            "track_intervals": [
                *(
                    ("x", "c", *bounds)
                    for bounds in ((0, 9), (12, 20), (11, 12), (11, 12))
                ),
                ("y", "c", 0, 10_000),
            ],
        },
        [("x", 2, 0), ("y", 1, 1)],
        "track span_count anchor_count",
    ),
    "join_elements": JobTestCase(
        {
            "block_variants": make_variant_rows(10, 15, 20),
            "regulatory_elements": [element(9, 15), element(10, 15), element(15, 19)],
        },
        [(10, None, F), (15, 10, T), (20, None, F)],
        "pos element_start ca",
    ),
    "join_elements_keep_edges": JobTestCase(
        {
            "block_variants": make_variant_rows(None, 5, 6, 6),
            "regulatory_elements": [
                element(5, 6),
                element(5, 6, "TF"),
                element(0, 9, None),
            ],
        },
        [(None, None, F, F), (5, 0, F, F), *[(6, 0, F, F)] * 2, *[(6, 5, T, T)] * 2],
        "pos element_start ca tf",
    ),
    "join_evidence": JobTestCase(
        {
            "block_variants": [*make_variant_rows(1, 2), ("b", "c", 3, None)],
            "rsid_crosswalk": [
                ("rs1", v(1)),
                ("rs1", v(1)),
                ("rs1", None),
                (None, v(2)),
            ],
            "regulatory_evidence": [("rs1", T, None), (None, T, T), ("RS1", T, T)],
        },
        [(1, T, F), (1, T, F), (2, F, F), (3, F, F)],
        "pos chip chromatin_accessibility",
    ),
    "join_frequencies": JobTestCase(
        {
            "block_variants": [*make_variant_rows(1, 1), ("b", "c", 2, None)],
            "allele_frequencies": [
                af(v(1), 0.5, 0.0, nan),
                af(v(1), 0.5, -1.0),
                af(None, 1, 1),
            ],
        },
        [*[(1, -1.0, 1e-7)] * 2, *[(1, 0.0, nan)] * 2, (2, 1e-7, 1e-7)],
        "pos af_afr af_amr",
    ),
    "join_pathogenicity": JobTestCase(
        {
            "block_variants": [
                ("b", "far", 9, v(1)),
                ("b", "c", 1, ".", "A", "C"),
                *make_variant_rows(2, 3),
            ],
            "missense_scores": [
                score(1, 0.5),
                score(1, 0.5, "u"),
                score(2, None),
                score(3, nan),
            ],
        },
        [(1, 0.0), (2, 0.0), (3, nan), (9, 0.5), (9, 0.5)],
        "pos am_pathogenicity",
    ),
    "link_enhancers_to_promoters": JobTestCase(
        {
            "cell_types": list(zip("uvwxyzq")),
            "regulatory_elements": [
                element(200_000, 200_010, "PLS"),
                element(200_000, 200_010, "pELS"),
                *(
                    element(start, start + 1, "dELS")
                    for start in (99_999, 100_000, 300_000)
                ),
                element(250_000, 250_001, "pELS"),
            ],
            "track_intervals": [
                *((track, "c", 0, 400_000) for track in "uvw"),
                *((track, "c", 240_000, 400_000) for track in "xyz"),
                ("q", "c", 240_000, 260_000),
            ],
        },
        [(100_000, 3, 1.0), (300_000, 3, 0.5)],
        "enhancer_start shared_cell_types jaccard",
    ),
    "lookup_conflicts": JobTestCase(
        {
            "block_variants": make_variant_rows(1, 2),
            "allele_frequencies": [
                af(v(1), nan),
                af(v(1), nan),
                af(v(2), 0.5),
                af(v(2), None),
            ],
            "rsid_crosswalk": [("rs1", v(1))],
            "regulatory_evidence": [("rs1", None), ("rs1", F)],
            "missense_scores": [score(1, 0.0), score(1, None), score(2, 0.5)],
            "regulatory_elements": [element(0, 2), element(0, 2, "TF"), element(1, 2)],
        },
        [("c", 2, v(2), 2, 0, 1, 2)],
    ),
    "lookup_match_rates": JobTestCase(
        {
            "block_variants": [
                *make_variant_rows(1, 1, 2, 3, 4),
                ("nameless", "c", 1, None),
            ],
            "allele_frequencies": [af(v(1), None)],
            "rsid_crosswalk": [("rs1", v(1)), ("rs2", v(2)), (None, v(4))],
            "regulatory_evidence": [("rs2",)],
            "missense_scores": [score(3, None)],
        },
        [("b", 4, 1, 2, 1, 1, 1, 0.25), ("nameless", 0, 0, 0, 0, 0, 0, None)],
    ),
    "nearest_element": JobTestCase(
        {
            "block_variants": [
                *make_variant_rows(10, 11, 21, 900_000),
                *make_variant_rows(1, chrom="d"),
            ],
            "regulatory_elements": [
                *(
                    element(*bounds)
                    for bounds in ((10, 18), (10, 12), (12, 18), (20, 20))
                ),
                element(23, 30, "PLS"),
            ],
        },
        [
            ("c", 10, 10, 12, 1, 14),
            ("c", 11, 10, 12, 0, 13),
            ("c", 21, 10, 18, 3, 3),
            ("c", 900_000, 23, 30, 899_970, 899_970),
            ("d", 1, None, None, None, None),
        ],
    ),
    "neighbourhood_annotation_counts": JobTestCase(
        {
            **CELLS,
            "block_variants": [
                *make_variant_rows(1, 1, 10_001, 10_002),
                *make_variant_rows(2, block="other"),
            ],
            "track_intervals": [("x", "c", 0, 2), ("UCE", "c", 10_001, 10_002)],
        },
        [(1, 1, 0, 0), (2, 0, 0, 0), (10_001, 2, 1, 1), (10_002, 1, 0, 0)],
        "pos neighbours open_neighbours conserved_neighbours",
    ),
    "one_row_per_variant": JobTestCase(
        {
            **CELLS,
            "block_variants": [
                *make_variant_rows(1, 2),
                *make_variant_rows(1, block="other"),
            ],
            "track_intervals": [("x", "c", 0, 1), ("x", "c", 0, 1), ("UCE", "c", 1, 2)],
            "allele_frequencies": [
                af(v(1), None, value) for value in (0.25, 0.5, nan, 1.5)
            ],
            "rsid_crosswalk": [("rs1", v(1)), ("rs2", v(1))],
            "regulatory_evidence": [("rs1", T), ("rs2", F)],
            "missense_scores": [score(1, 0.25), score(1, 0.75), score(2, -1.0)],
            "regulatory_elements": [element(0, 1), element(0, 2, "TF")],
        },
        [(1, 1, F, 0.5, T, 0.75, T, T), (2, 0, T, 1e-7, F, 0.0, F, T)],
        "pos open_cell_types in_uce af_afr chip am_pathogenicity ca tf",
    ),
    "pathogenicity_rank_scale": JobTestCase(
        {
            "missense_scores": list(
                map(score, (1, 1, 2, 3, 4, 5), (0.1, 1.0, 0.5, 0.5, 0.0, nan))
            )
        },
        [
            (v(1), 1.0, 1, 10 * log10(4)),
            *((v(pos), 0.5, 3, 10 * log10(4 / 3)) for pos in (2, 3)),
            (v(4), 0.0, 4, 0.0),
        ],
    ),
    "pivot_labels": JobTestCase(
        {
            "regulatory_elements": [
                element(1, 2),
                element(1, 2),
                element(1, 2, "TF"),
                element(2, 1),
            ]
        },
        [(1, 2, T, T, F)],
        "start_pos end_pos ca tf pls",
    ),
    "population_differentiation": JobTestCase(
        {
            "block_variants": [
                *make_variant_rows(1, 1, 2),
                *make_variant_rows(3, block="fixed"),
            ],
            "allele_frequencies": [
                af(v(1), None, 1.0, 0.0),
                af(v(2), None, 0.5, 0.5, -1.0),
                af(v(3), None, 0.0, 0.0),
            ],
        },
        [("b", "afr", "amr", 2, 1 / 1.5), ("fixed", "afr", "amr", 1, None)],
    ),
    "population_specific_variants": JobTestCase(
        {
            "block_variants": make_variant_rows(1, 2, 3),
            "allele_frequencies": [
                af(v(1), None, 0.0, 0.004, 0.05, 0.0, 0.0),
                af(v(2), None, 0.0, 0.005, 0.9, 0.0, 0.0),
                af(v(3), None, 0.0, None, 0.9, 0.0, 0.0),
            ],
        },
        [(v(1), "eas", 0.05, 0.004)],
    ),
    "qtl_track_enrichment": JobTestCase(
        {
            "block_variants": [
                *make_variant_rows(1, 2),
                *make_variant_rows(3, block="other"),
            ],
            "track_intervals": [("x", "c", 0, 1), ("missed", "c", 3, 9)],
            "rsid_crosswalk": [("rs1", v(1)), ("rs2", v(2))],
            "regulatory_evidence": [("rs1", F, F, T), ("rs2", T, T, None)],
        },
        # The leave-one-block-out odds ratios are 9 and 3, so their logs differ by log(3).
        [("x", 1, 0, 0, 2, log(15), log(3) / 2)],
    ),
    "read_block_manifest": JobTestCase(
        {
            "landed_lines": make_landing_rows("lists/c_1_9/variant_list.tsv")
            + make_landing_rows(
                "manifest/blocks.bed",
                "end\tchr\tstart",
                "9\tc\t01",
                "9\tc\t1",
                "9\tc\t9",
            )
        },
        [("c_1_9", "c", 1, 9, T)],
    ),
    "read_element_files": JobTestCase(
        {
            "landed_lines": make_landing_rows(
                "elements/elements.bed", "c\t0\t1\t\tE\todd", "c\t0\t1\tD\tE"
            )
        },
        [("c", 0, 1, None, "E", "odd")],
    ),
    "read_variant_lists": JobTestCase(
        {
            "landed_lines": make_landing_rows(
                "lists/b/variant_list.tsv",
                "c 1 id A C",
                " c  5\tid ACG A more",
                "c 0 i A C",
                "c 5",
            )
        },
        [("b", "c", 4, 5, "id", "ACG", "A")],
    ),
    "rescue_unmatched_variants": JobTestCase(
        {
            "block_variants": [
                ("b", "1", 5, "padded", "gat", "GCT"),
                ("b", "chr1", 6, "swapped", "C", "A"),
                ("b", "chr1", 6, "chr1_6_A_C", "A", "C"),
                ("b", "chr1", 7, "repeat", "TT", "TTT"),
            ],
            "allele_frequencies": [af("chr1_6_A_C", 0.25), af("chr1_6_A_C", 7.0)],
        },
        [
            ("padded", "chr1_6_A_C", "cleaned", "chr1_6_A_C", 0.25),
            ("repeat", "chr1_7_T_TT", "none", None, None),
            ("swapped", "chr1_6_C_A", "swapped", "chr1_6_A_C", 0.75),
        ],
        "variant_id clean_id match_kind matched_id af",
    ),
    "rsid_mapping_audit": JobTestCase(
        {
            "block_variants": make_variant_rows(1),
            "rsid_crosswalk": [
                ("rs1", v(1)),
                ("rs1", v(2)),
                *[("rs2", v(2))] * 2,
                ("rs3", None),
            ],
            "regulatory_evidence": [
                ("rs1",),
                ("rs1",),
                ("rs2",),
                (" RS2",),
                ("rs3",),
                (None,),
            ],
        },
        [
            (" RS2", 1, 0, 0, "fixable"),
            ("rs1", 2, 2, 1, "ambiguous"),
            ("rs2", 1, 1, 0, "unique"),
            ("rs3", 1, 0, 0, "unmapped"),
        ],
    ),
    "top_variants_per_block": JobTestCase(
        {
            **CELLS,
            "block_variants": make_variant_rows(*range(1, 14), 13),
            "track_intervals": [
                ("x", "c", 11, 13),
                ("y", "c", 11, 12),
                ("UCE", "c", 12, 13),
            ],
            "missense_scores": [score(11, 0.5), score(10, 1.5)],
        },
        [
            (1, 13, 2),
            (2, 12, 1),
            (3, 11, 0),
            *((pos + 3, pos, 0) for pos in range(1, 8)),
        ],
        "block_rank pos support",
    ),
    "track_annotation_correlation": JobTestCase(
        {
            "block_variants": make_variant_rows(1, 1, 2),
            "track_intervals": [("x", "c", 0, 1), ("y", "c", 1, 2), ("Z", "c", 0, 2)],
        },
        [
            ("Z", "x", 2, 1, 1, None),
            ("Z", "y", 2, 1, 1, None),
            ("x", "y", 1, 1, 0, -1.0),
        ],
    ),
    "track_base_jaccard": JobTestCase(
        {"track_intervals": list(zip("xxyz", "cccc", (0, 2, 4, 10), (4, 6, 10, 11)))},
        [("x", "y", 2, 10, 0.2)],
    ),
    "track_coverage_summary": JobTestCase(
        {
            "block_variants": make_variant_rows(6, 6, 7),
            "track_intervals": list(
                zip("xxxxy", "ccccc", (0, 0, 4, 7, 5), (4, 4, 6, 8, 5))
            ),
        },
        [("x", 4, 2, 7, 2, 1), ("y", 0, 0, 0, 0, 0)],
    ),
    "transcript_burden": JobTestCase(
        {
            "block_variants": make_variant_rows(1, 1, 2),
            "allele_frequencies": [af(v(1), 0.5)],
            "missense_scores": [
                *map(score, (1, 1, 2, 3), (0.25, 0.5, 1.0, 0.0)),
                score(3, 0.5, "u"),
                score(1, 0.5, None),
            ],
        },
        [("t", 3, 2, 0.5, 0.75, 0.25 + 1e-7), ("u", 1, 0, 0.5, None, 0.0)],
    ),
    "validate_frequencies": JobTestCase(
        {
            "allele_frequencies": [
                af(variant_id, *[value] * 6)
                for variant_id, value in zip("aabbcc", (0.0, 1.0, 0.5, inf, nan, None))
            ]
        },
        [(6, 1, 1, 1, 1, 2, 0.5, 1)] * 6,
        """total_rows null_values nan_values out_of_range zero_values positive_values mean_value
        conflicting_ids""",
    ),
    "variant_density_windows": JobTestCase(
        {
            "block_variants": [
                *make_variant_rows(0, 100_001),
                *(
                    ("b", "c", 100_000, "id", *alleles)
                    for alleles in ("AG", "ag", "AA", ("A", "AT"), "A*")
                ),
            ]
        },
        [("c", 0, 4, 1, 0, 1, None), ("c", 100_000, 1, 0, 1, 0, 0.0)],
    ),
    "variants_to_intervals": JobTestCase(
        {
            "ld_blocks": [("c", 0, 9)],
            "block_variants": [
                ("c_0_9", "c", 1, "id", "ACG", "A"),
                *make_variant_rows(0, block="c_0_9"),
                *make_variant_rows(5),
            ],
        },
        [("c_0_9", "c", 0, 1, "id", "ACG", "A")],
    ),
}


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    def make_job_runner(name: str):
        input_dir = write_tables(tmp_path_factory.mktemp("case"), **CASES[name].tables)
        return lambda spark, _: all_jobs()[name](spark, input_dir)

    return run_jobs_concurrently(
        spark, {name: make_job_runner(name) for name in CASES}, ""
    )


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_hand_computed_rows(finished, name):
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-7, nan_ok=True)
            if isinstance(value, float)
            else value
        )

    table = finished[name].result().rows
    case = CASES[name]
    actual = to_sorted_rows(table.select(case.columns.split() or table.column_names))
    assert actual == [tuple(map(approx_if_float, row)) for row in case.expected]
