"""Nine synthetic variants with hand-computed expected annotations."""

BLOCKS = [("chr1", 0, 1000), ("chr2", 0, 1000), ("chr10", 0, 1000), ("chr3", 0, 1000)]

_IDS = [
    "chr1_100_A_G",
    "chr1_110_C_T",
    "chr1_200_C_T",
    "chr1_200_C_A",
    "chr1_300_GTT_G",
    "chr1_400_T_C",
    "chr1_500_A_C",
    "chr2_50_G_A",
    "chr10_70_T_G",
]


def list_row(variant_id: str) -> tuple:
    chrom, pos, ref, alt = variant_id.split("_")
    return f"{chrom}_0_1000", chrom, int(pos), variant_id, ref, alt


def _make_frequency_row(
    variant_id: str, allele_count: int, af_afr: float | None, af_eur: float
) -> tuple:
    return (
        variant_id,
        variant_id.split("_")[0],
        allele_count,
        20,
        None,
        af_afr,
        None,
        None,
        af_eur,
    )


TABLES = {
    "ld_blocks": BLOCKS,
    "cell_types": [("B_cell",)],
    "block_variants": [list_row(variant_id) for variant_id in _IDS],
    "track_intervals": [
        ("B_cell", "chr1", 99, 100),
        ("B_cell", "chr1", 150, 250),
        ("B_cell", "chr1", 199, 200),
        ("B_cell", "chr1", 300, 310),
        ("RoCC", "chr1", 0, 1000),
        ("RoCC", "chr2", 40, 49),
        ("RoCC", "chr10", 69, 70),
        ("UCE", "chr3", 0, 10),
    ],
    "regulatory_elements": [
        ("chr1", 90, 120, "D1", "E1", "PLS"),
        ("chr1", 199, 200, "D2", "E2", "dELS"),
        ("chr1", 290, 310, "D3", "E3", "CA"),
        ("chr1", 290, 310, "D4", "E4", "TF"),
        ("chr1", 390, 410, "D5", "E5", "pELS"),
        ("chr1", 395, 405, "D6", "E6", "CA-CTCF"),
        ("chr1", 480, 500, "D7", "E7", "dELS"),
        ("chr2", 40, 60, "D8", "E8", "PLS"),
    ],
    "regulatory_evidence": [
        ("rs1", True, False, True, False),
        ("rs2", False, True, None, False),
        ("rs2", False, True, False, False),
        ("rs9", True, True, True, True),
    ],
    "rsid_crosswalk": [
        ("rs1", "chr1_200_C_T"),
        ("rs1", "chr1_200_C_A"),
        ("rs2", "chr1_400_T_C"),
    ],
    "missense_scores": [
        ("chr1", 110, "C", "T", "T1", None, 0.75),
        ("chr1", 110, "C", "T", "T2", None, 0.5),
        ("chr1", 200, "C", "A", "T1", None, 0.25),
    ],
    "allele_frequencies": [
        _make_frequency_row("chr1_100_A_G", 10, 0.25, 0.5),
        _make_frequency_row("chr1_200_C_T", 3, None, 0.125),
        _make_frequency_row("chr2_50_G_A", 7, 0.5, 0.5),
        _make_frequency_row("chr2_50_G_A", 8, 0.5, 0.5),
        _make_frequency_row("chr10_99_A_T", 1, 0.75, 0.75),
    ],
}

# Fields: variant ID, three overlap counts, af_afr, af_eur, pathogenicity score, flags set to true.
ANNOTATED = [
    ("chr10_70_T_G", [0, 1, 0], 1e-7, 1e-7, 0.0, []),
    ("chr1_100_A_G", [1, 1, 0], 0.25, 0.5, 0.0, []),
    ("chr1_110_C_T", [0, 1, 0], 1e-7, 1e-7, 0.5, []),
    ("chr1_110_C_T", [0, 1, 0], 1e-7, 1e-7, 0.75, []),
    ("chr1_200_C_A", [2, 1, 0], 1e-7, 1e-7, 0.25, ["chip", "qtl", "dels"]),
    ("chr1_200_C_T", [2, 1, 0], 1e-7, 0.125, 0.0, ["chip", "qtl", "dels"]),
    ("chr1_300_GTT_G", [0, 1, 0], 1e-7, 1e-7, 0.0, ["ca", "tf"]),
    (
        "chr1_400_T_C",
        [0, 1, 0],
        1e-7,
        1e-7,
        0.0,
        ["chromatin_accessibility", "ca_ctcf"],
    ),
    ("chr1_400_T_C", [0, 1, 0], 1e-7, 1e-7, 0.0, ["chromatin_accessibility", "pels"]),
    ("chr1_500_A_C", [0, 1, 0], 1e-7, 1e-7, 0.0, []),
    ("chr2_50_G_A", [0, 0, 0], 0.5, 0.5, 0.0, []),
    ("chr2_50_G_A", [0, 0, 0], 0.5, 0.5, 0.0, []),
]
