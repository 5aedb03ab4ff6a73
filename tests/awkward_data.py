"""Small, dense test tables combining boundary values, ties, duplicates, nulls and invalid records.

All data is synthetic, including the malformed text lines.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

CELL_TYPES = [
    "B cell",
    "T-cell,CD4",
    "Neuron.v2",
    "β_islet",
    "Fetal_gut",
    "TF",
    "tf",
    "back`tick",
]
OTHER_TRACKS = ["RoCC", "UCE", "Pileup"]
CCRE_LABELS = "CA CA-CTCF CA-H3K4me3 CA-TF PLS PLS TF dELS pELS DELS none".split()
ALLELES = [
    *"AACCGGTT",
    "a",
    "g",
    "*",
    "<DEL>",
    "AT",
    "CAT",
    "cgT",
    "CAAT",
    "GATTACA" * 400,
    "é",
]

# Positions cluster at bin, chunk, segment and window boundaries, and beyond 2 ** 32.
ANCHOR_POSITIONS = [
    10,
    2_048,
    7_048,
    12_048,
    100_000,
    2**18,
    2**19,
    2**22,
    5_000_000_000,
]
BLOCKS = [
    ("chr1", 0, 2_048),
    ("chr1", 2_048, 2**19),
    ("chr1", 2_048, 2**18),
    ("chr1", 300_001, 6_000_000_000),
    ("chr2", 0, 2**22),
    ("chr10", 1, 2**23),
    ("chr3", 5, 50),
    ("chr4", 0, 100),
    ("chr5", 0, 100),
]
BASE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=UTC)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every standard table."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.changes = [self.change() for _ in range(260)]
        self.folders = ["_".join(map(str, block)) for block in BLOCKS[:6]] + [
            "chrX_0_9",
            "a b/c%",
        ]

    def chrom(self) -> str:
        return self.pick(["chr1", "chr1", "chr1", "chr2", "chr2", "chr10", "1", "chrX"])

    def pos(self) -> int:
        return self.pick(ANCHOR_POSITIONS) + self.random.randint(-12, 12)

    def change(self) -> tuple:
        return self.chrom(), self.pos(), self.pick(ALLELES), self.pick(ALLELES)

    def interval(self) -> tuple:
        start = self.pos()
        return (
            self.chrom(),
            start,
            start + self.pick([-3, 0, 1, 1, 2, 3, 5, 8, 13, 21, 5_000]),
        )

    def variant_id(self, variant: tuple | None = None) -> str:
        if self.random.random() < 0.05:
            return self.pick([".", "rs1"])
        chrom, pos, ref, alt = variant or self.pick(self.changes)
        if variant is None and self.random.random() < 0.15:
            ref, alt = alt.upper(), ref.upper()
        return f"{chrom}_{pos}_{ref}_{alt}"

    def rsid(self) -> str:
        number = self.random.randint(1, 220)
        return self.pick(
            [f"rs{number}"] * 12 + [f"RS{number}", f"rs{number} ", f"rs0{number}"]
        )

    def fraction(self) -> float:
        boundary_values = [
            0.0,
            0.0,
            0.0,
            0.001,
            0.005,
            0.01,
            0.05,
            0.2,
            0.5,
            0.5,
            1.0,
            1e-7,
        ]
        invalid = self.pick([math.nan, -1.0, 1.5, math.inf])
        return self.pick(
            [self.pick(boundary_values)] * 6 + [self.random.random()] * 4 + [invalid]
        )

    def list_row(self) -> tuple:
        variant = chrom, pos, ref, alt = self.pick(self.changes)
        chrom_folders = [
            folder for folder in self.folders if folder.startswith(f"{chrom}_")
        ]
        folder = self.pick(
            chrom_folders
            if chrom_folders and self.random.random() < 0.85
            else self.folders
        )
        return folder, chrom, pos, self.variant_id(variant), ref, alt

    def revision_row(self) -> tuple:
        folder, chrom, pos, *rest = self.list_row()
        written_at = BASE_TIMESTAMP + timedelta(
            hours=self.pick([0, 23, 24, 47]), minutes=self.pick([0, 59])
        )
        delay = timedelta(hours=self.pick([1, 24, 700]), microseconds=self.pick([0, 1]))
        received_at = written_at + delay
        folder = self.folders[0] if folder == self.folders[1] else folder
        revision = 5_000_000_000 + self.random.randint(1, 3)
        return (
            revision,
            folder,
            chrom,
            pos + self.pick([0, 0, 1]),
            *rest,
            written_at,
            received_at,
        )

    def frequency_row(self) -> tuple:
        variant_id = self.variant_id()
        chrom = (
            variant_id.split("_")[0] if self.random.random() < 0.85 else self.chrom()
        )
        frequencies = [self.fraction() for _ in range(7)]
        if self.random.random() < 0.15:
            frequencies[1:6] = self.random.sample(
                [0.0, 0.001, 0.004, self.pick([0.0, 0.005]), 0.05], 5
            )
        return variant_id, chrom, self.pick([1, 2]), 100, *frequencies

    def evidence_row(self) -> tuple:
        flags = [self.random.random() < 0.4 for _ in range(5)]
        return (
            self.rsid(),
            *flags,
            self.pick(["1a", "7"]),
            self.pick([self.fraction(), 0.5, 0.9]),
        )

    def score_row(self) -> tuple:
        variant = self.pick([self.pick(self.changes), self.change()])
        return *variant, self.pick(["T1", "T2", "T3"]), "A1C", self.fraction()

    def dirtied(
        self, row_factory, count: int, filled: tuple[int, ...] = ()
    ) -> list[tuple]:
        """Generate rows with duplicates and random nulls; column indices in ``filled`` are never nulled."""
        rows = [row_factory() for _ in range(count)]
        rows += self.random.choices(rows, k=count // 5)
        return [
            tuple(
                None if col_idx not in filled and self.random.random() < 0.03 else value
                for col_idx, value in enumerate(row)
            )
            for row in rows
        ]

    def tables(self) -> dict[str, list[tuple]]:
        def make_peak_row() -> tuple:
            return (
                self.pick(CELL_TYPES + OTHER_TRACKS),
                *self.interval(),
                "peak",
                self.fraction(),
            )

        def make_element_row() -> tuple:
            return *self.interval(), "D1", "E1", self.pick(CCRE_LABELS)

        cell_types = [*CELL_TYPES, "No_peaks"]
        elements = self.dirtied(make_element_row, 130)
        elements += [(*row[:5], self.pick(CCRE_LABELS)) for row in elements[:20]]
        return {
            "ld_blocks": BLOCKS,
            "cell_types": [
                (name, BASE_TIMESTAMP + timedelta(days=i % 3 - 1))
                for i, name in enumerate(cell_types)
            ],
            "block_variants": [
                *self.dirtied(self.list_row, 450, filled=(0,)),
                ("chr4_0_100", "chr4", 50, "chr4_50_A_C", "A", "C"),
                ("chr5_0_100", "chr5", 50, "tab\tinside", "A", "C"),
                ("chr5_0_100", "chr5", 51, None, "A", "C"),
            ],
            "list_revisions": [
                *self.dirtied(self.revision_row, 300, filled=(0, 1, 7, 8)),
                (
                    1,
                    "chr4_0_100",
                    "chr4",
                    50,
                    "chr4_50_A_G",
                    "A",
                    "G",
                    BASE_TIMESTAMP,
                    BASE_TIMESTAMP,
                ),
                (
                    2,
                    "chr4_0_100",
                    None,
                    50,
                    "chr4_50_A_T",
                    "A",
                    "T",
                    BASE_TIMESTAMP,
                    BASE_TIMESTAMP,
                ),
            ],
            "track_intervals": [
                *self.dirtied(make_peak_row, 700, filled=(0,)),
                *[("B cell", "chr4", 40, 60)] * 130,
                ("UCE", "chr10", 2_040, 10**17),
                ("Neuron.v2", "chr2", 2**18 - 3, 2**22 + 1),
            ],
            "regulatory_elements": [
                *elements,
                ("chr10", 2**19, 10**16, None, None, "dELS"),
            ],
            "allele_frequencies": self.dirtied(self.frequency_row, 260, filled=(1,)),
            "rsid_crosswalk": self.dirtied(
                lambda: (self.rsid(), self.variant_id()), 280
            ),
            "regulatory_evidence": self.dirtied(self.evidence_row, 260),
            "missense_scores": self.dirtied(self.score_row, 220),
            "landed_lines": [
                (path, line_no, line)
                for path, lines in self.text_files().items()
                for line_no, line in (enumerate(lines, 1) if lines else [(0, None)])
            ],
        }

    def line(self, fields) -> str:
        """Join fields with tabs, occasionally injecting the kinds of corruption seen in source files."""
        fields = [str(field) for field in fields]
        corruption_draw = self.random.random()
        if corruption_draw < 0.15:
            malformed_values = [
                "",
                "",
                "n/a",
                " 5",
                "-1",
                "+2",
                "007",
                "1e3",
                ".5",
                "1" * 19,
                "TRUE",
                "yes",
            ]
            fields[self.random.randrange(len(fields))] = self.pick(malformed_values)
        elif corruption_draw < 0.22:
            fields = self.pick([fields[:-1], [*fields, "more"], [*fields, ""], []])
        return "\t".join(fields)

    def headed(self, columns: list[str], rows: list[tuple]) -> list[str]:
        column_order = self.random.sample(range(len(columns)), len(columns))
        lines = [self.line(row[col_idx] for col_idx in column_order) for row in rows]
        return ["\t".join(columns[col_idx] for col_idx in column_order), *lines]

    def text_files(self) -> dict[str, list[str]]:
        def make_track_lines() -> list[str]:
            header_lines = self.random.sample(
                ["#chrom\tstart", "track name=x", "browser hide", ""], 2
            )
            return header_lines + [
                self.line((*self.interval(), "peak")) for _ in range(40)
            ]

        evidence_columns = [
            "rsid",
            "ChIP",
            "Chromatin_accessibility",
            "QTL",
            "PWM",
            "Footprint",
        ]
        score_columns = [
            "#CHROM",
            "POS",
            "REF",
            "ALT",
            "transcript_id",
            "REF",
            "am_pathogenicity",
        ]
        files = {
            "notes.txt": ["stray"],
            "third/manifest/blocks.bed": ["chr\tstart", "chr9\t1"],
        }
        for batch in ("first", "second drop"):
            blocks = [(*block, "x") for block in BLOCKS * 2]
            batch_files = {
                "manifest/blocks.bed": self.headed(
                    ["chr", "start", "end", "panel"], blocks
                ),
                "elements/elements.bed": [
                    self.line((*self.interval(), "D1", "E1", self.pick(CCRE_LABELS)))
                    for _ in range(70)
                ],
                "evidence/evidence.tsv": self.headed(
                    [
                        *evidence_columns,
                        "ranking" if batch == "first" else "rank",
                        "score",
                    ],
                    [self.evidence_row() for _ in range(120)],
                ),
                "missense/scores.tsv.gz": ["# one", "#", "# three"]
                + self.headed(
                    score_columns,
                    [(*row[:5], row[2], row[6]) for row in self.scores(90)],
                ),
                "conservation/RoCC.bed.gz": make_track_lines(),
                "conservation/Other.bed.gz": make_track_lines(),
                "adult/No_peaks.bed": [],
                "adult/Old.bed.bak": make_track_lines(),
                "fetal/Fetal_unlisted.bed": make_track_lines(),
                "lists/chr3_5_50/variant_list.tsv": [],
                **{f"adult/{name}.bed": make_track_lines() for name in CELL_TYPES},
            }
            for folder, *fields in (self.list_row() for _ in range(160)):
                line = self.line(fields)
                lines = batch_files.setdefault(
                    f"lists/{folder}/variant_list.tsv", ["chr1 5 a b c"]
                )
                lines.append(self.pick([line, line, " " + line.replace("\t", "  ")]))
            files |= {f"{batch}/{path}": lines for path, lines in batch_files.items()}
        files["first/conservation/UCE.bed.gz"] = make_track_lines()
        files["first/fetal/Fetal_gut.bed"] = make_track_lines()
        return files

    def scores(self, count: int) -> list[tuple]:
        return [self.score_row() for _ in range(count)]
