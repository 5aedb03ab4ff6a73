"""Column groups, vocabularies, defaults and table schemas shared by all jobs.

``pos`` is 1-based. Intervals are 0-based and half-open, so an interval covers a position when
``start_pos < pos <= end_pos``.
"""

SITE_COLUMNS = ("chrom", "pos")
VARIANT_COLUMNS = ("chrom", "pos", "variant_id")
ALLELE_CHANGE_COLUMNS = ("chrom", "pos", "ref_allele", "alt_allele")
INTERVAL_COLUMNS = ("chrom", "start_pos", "end_pos")
LIST_FIELDS = ("chrom", "pos", "variant_id", "ref_allele", "alt_allele")
BED_FIELDS = ("chrom", "start_pos", "end_pos", "variant_id", "ref_allele", "alt_allele")

# Conservation tracks, whose counts are ordered after the cell type counts.
CONSERVATION_TRACKS = ("RoCC", "UCE")

# Standard classes of candidate regulatory elements and their flag columns.
ELEMENT_LABELS = ("CA", "CA-CTCF", "CA-H3K4me3", "CA-TF", "PLS", "TF", "dELS", "pELS")
LABEL_FLAGS = tuple(label.lower().replace("-", "_") for label in ELEMENT_LABELS)
PROMOTER_LABEL = "PLS"
ENHANCER_LABELS = ("dELS", "pELS")

# Experimental evidence types reported in annotated output, and their flag columns.
EVIDENCE_KINDS = ("ChIP", "Chromatin_accessibility", "QTL", "PWM")
EVIDENCE_FLAGS = tuple(kind.lower() for kind in EVIDENCE_KINDS)

# Prefix that identifies population frequency columns (case-insensitive).
FREQUENCY_PREFIX = "af_"
POPULATIONS = ("afr", "amr", "eas", "eur", "sas")
FREQUENCY_COLUMNS = tuple(FREQUENCY_PREFIX + population for population in POPULATIONS)

# Default annotation values for variants with no lookup match.
DEFAULT_FREQUENCY = 1e-7
DEFAULT_PATHOGENICITY = 0.0

TABLE_SCHEMAS = {
    "ld_blocks": "chrom string, start_pos bigint, end_pos bigint",
    "cell_types": "track string, added_at timestamp",
    "block_variants": (
        "block_id string, chrom string, pos bigint, variant_id string, "
        "ref_allele string, alt_allele string"
    ),
    "list_revisions": (
        "revision_id bigint, block_id string, chrom string, pos bigint, variant_id string, "
        "ref_allele string, alt_allele string, written_at timestamp, received_at timestamp"
    ),
    "track_intervals": (
        "track string, chrom string, start_pos bigint, end_pos bigint, "
        "peak_name string, peak_score double"
    ),
    "regulatory_elements": (
        "chrom string, start_pos bigint, end_pos bigint, "
        "accession1 string, accession2 string, ccre_label string"
    ),
    "allele_frequencies": (
        "variant_id string, chrom string, ac int, an int, af double, af_afr double, "
        "af_amr double, af_eas double, af_eur double, af_sas double, maf_eur double"
    ),
    "rsid_crosswalk": "rsid string, variant_id string",
    "regulatory_evidence": (
        "rsid string, chip boolean, chromatin_accessibility boolean, qtl boolean, pwm boolean, "
        "footprint boolean, evidence_rank string, evidence_score double"
    ),
    "missense_scores": (
        "chrom string, pos bigint, ref_allele string, alt_allele string, "
        "transcript_id string, protein_change string, am_pathogenicity double"
    ),
    "landed_lines": "file_path string, line_no bigint, line_text string",
}

# Columns each table must have for any job to use it. Extra columns are preserved.
REQUIRED_COLUMNS = {
    "ld_blocks": INTERVAL_COLUMNS,
    "cell_types": ("track",),
    "block_variants": ("block_id", *LIST_FIELDS),
    "list_revisions": ("revision_id", "block_id", *LIST_FIELDS),
    "track_intervals": ("track", *INTERVAL_COLUMNS),
    "regulatory_elements": (*INTERVAL_COLUMNS, "ccre_label"),
    "allele_frequencies": ("variant_id", "chrom"),
    "rsid_crosswalk": ("rsid", "variant_id"),
    "regulatory_evidence": ("rsid", *EVIDENCE_FLAGS),
    "missense_scores": (*ALLELE_CHANGE_COLUMNS, "am_pathogenicity"),
    "landed_lines": ("file_path", "line_no", "line_text"),
}
