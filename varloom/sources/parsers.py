"""Parsers for the text inputs. Each takes numbered lines and filters to the files it handles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.operators.joins import join_listing
from varloom.operators.lookups import key_scores
from varloom.schema import CONSERVATION_TRACKS, EVIDENCE_KINDS
from varloom.sources import deliveries
from varloom.sources.deliveries import in_same_drop, is_file, extract_wildcard_value
from varloom.sources.fields import (
    Header,
    Parsed,
    decimal,
    field,
    field_count,
    flag,
    interval_faults,
    sort_out,
    whole_number,
    with_fields,
)

# Flag column headers in an evidence file. Table columns use the lowercase names.
EVIDENCE_FLAG_HEADERS = (*EVIDENCE_KINDS, "Footprint")

# The header of a score file follows three lines of preamble.
SCORE_HEADER_LINE = 4

# Comment, header and empty lines in a track file, which contain no interval.
_TRACK_SKIP_LINE_PATTERN = r"\A(#|track|browser|\z)"


def parse_manifest(lines: DataFrame) -> Parsed:
    """Parse all manifests into deduplicated ``ld_blocks`` rows."""
    header = Header(["chr", "start", "end"])
    blocks_df, rejected_df = sort_out(
        header.body(lines.where(is_file(deliveries.MANIFEST_FILE))),
        header.faults(all_required=True) | interval_faults(),
        chrom=header["chr"],
        start_pos=whole_number(header["start"]),
        end_pos=whole_number(header["end"]),
    )
    return Parsed(blocks_df.distinct(), rejected_df)


def get_delivered_blocks(listing_df: DataFrame) -> DataFrame:
    """Return the ``block_id`` of every block that has a variant list file, even an empty one."""
    return _distinct_wildcard_values(listing_df, deliveries.LIST_FILE).toDF("block_id")


def parse_variant_lists(lines: DataFrame) -> Parsed:
    """Parse tab- or space-delimited variant lists into ``block_variants`` rows.

    ``block_id`` is taken from the parent folder name.
    """
    data_lines = lines.where(is_file(deliveries.LIST_FILE) & (F.col("line_no") > 1))
    return sort_out(
        with_fields(data_lines, F.regexp_extract_all("line_text", F.lit("[^ \t]+"), 0)),
        {
            "field_count": field_count() < 5,
            "bad_position": F.expr("pos IS NULL OR pos < 1"),
        },
        block_id=extract_wildcard_value(deliveries.LIST_FILE),
        chrom=field(0),
        pos=whole_number(field(1)),
        variant_id=field(2),
        ref_allele=field(3),
        alt_allele=field(4),
    )


def get_delivered_cell_types(listing_df: DataFrame) -> DataFrame:
    """Return the ``track`` name of every file in an adult folder, even if it has no intervals."""
    return _distinct_wildcard_values(listing_df, deliveries.ADULT_FILE).toDF("track")


def get_expected_track_files(lines: DataFrame) -> DataFrame:
    """Return the expected file for each track in each drop, as ``(file_path, track)`` rows.

    The adult folder lists all cell types, but fetal intervals are read from the fetal folder.
    """
    cell_type = extract_wildcard_value(deliveries.ADULT_FILE)
    conservation_track = extract_wildcard_value(deliveries.CONSERVATION_FILE)
    fetal_file = in_same_drop(deliveries.FETAL_FILE, cell_type)
    source_path = F.when(cell_type.contains(deliveries.FETAL_MARKER), fetal_file)
    return (
        lines.select("file_path")
        .distinct()
        .where((cell_type != "") | conservation_track.isin(*CONSERVATION_TRACKS))
        .select(
            source_path.otherwise(F.col("file_path")).alias("file_path"),
            F.concat(cell_type, conservation_track).alias("track"),
        )
    )


def parse_tracks(lines: DataFrame) -> Parsed:
    """Parse the first three fields of each track file into ``track_intervals`` rows."""
    track_lines = join_listing(
        lines, get_expected_track_files(lines), ["file_path"], "inner"
    )
    return sort_out(
        with_fields(
            track_lines.where(~F.col("line_text").rlike(_TRACK_SKIP_LINE_PATTERN))
        ),
        {"field_count": field_count() < 3} | interval_faults(),
        track=F.col("track"),
        chrom=field(0),
        start_pos=whole_number(field(1)),
        end_pos=whole_number(field(2)),
    )


def parse_elements(lines: DataFrame) -> Parsed:
    """Parse headerless files with exactly six fields into ``regulatory_elements`` rows."""
    return sort_out(
        with_fields(
            lines.where(is_file(deliveries.ELEMENT_FILE) & (F.col("line_no") > 0))
        ),
        {"field_count": field_count() != 6} | interval_faults(),
        chrom=field(0),
        start_pos=whole_number(field(1)),
        end_pos=whole_number(field(2)),
        accession1=field(3),
        accession2=field(4),
        ccre_label=field(5),
    )


def parse_evidence(lines: DataFrame) -> Parsed:
    """Parse ``regulatory_evidence`` rows. Empty fields and missing columns become null."""
    header = Header(["rsid", *EVIDENCE_FLAG_HEADERS, "ranking", "score"])
    flag_columns = {name: name.lower() for name in EVIDENCE_FLAG_HEADERS}
    rejection_rules = header.faults(all_required=False) | {
        "bad_flag": F.greatest(
            *(header.unreadable(*names) for names in flag_columns.items())
        ),
        "bad_score": header.unreadable("score", "evidence_score"),
    }
    return sort_out(
        header.body(lines.where(is_file(deliveries.EVIDENCE_FILE))),
        rejection_rules,
        rsid=header["rsid"],
        **{column: flag(header[name]) for name, column in flag_columns.items()},
        evidence_rank=header["ranking"],
        evidence_score=decimal(header["score"]),
    )


def parse_scores(lines: DataFrame) -> Parsed:
    """Parse missense substitution scores, keyed by variant id. Empty fields become null."""
    header = Header(
        ["#CHROM", "POS", "REF", "ALT", "am_pathogenicity"], SCORE_HEADER_LINE
    )
    rejection_rules = header.faults(all_required=True) | {
        "bad_position": header.unreadable("POS", "pos"),
        "bad_score": header.unreadable("am_pathogenicity", "am_pathogenicity"),
    }
    scores_df, rejected_df = sort_out(
        header.body(lines.where(is_file(deliveries.SCORE_FILE))),
        rejection_rules,
        chrom=header["#CHROM"],
        pos=whole_number(header["POS"]),
        ref_allele=header["REF"],
        alt_allele=header["ALT"],
        am_pathogenicity=decimal(header["am_pathogenicity"]),
    )
    return Parsed(key_scores(scores_df), rejected_df)


def _distinct_wildcard_values(listing_df: DataFrame, layout: str) -> DataFrame:
    return (
        listing_df.where(is_file(layout))
        .select(extract_wildcard_value(layout))
        .distinct()
    )
