"""Plain SQL queries over a data directory's variants, used by brute-force checks."""

from __future__ import annotations

from collections import defaultdict

from tests.support import to_sorted_rows, run_sql

VARIANTS_SQL = """(SELECT DISTINCT chrom, pos, variant_id FROM block_variants
    WHERE chrom IS NOT NULL AND pos IS NOT NULL AND variant_id IS NOT NULL)"""
EVIDENCE_SQL = "(FROM regulatory_evidence JOIN rsid_crosswalk USING (rsid))"


def select(folder: str, sql: str) -> list[tuple]:
    return to_sorted_rows(run_sql(folder, sql))


def variants(folder: str) -> set[tuple]:
    """Return the distinct ``(chrom, pos, variant_id)`` tuples with no null fields."""
    return set(select(folder, f"FROM {VARIANTS_SQL}"))


def cell_types(folder: str) -> list[str]:
    return [track for (track,) in select(folder, "SELECT track FROM cell_types")]


def covered_variants(
    folder: str, table="track_intervals", name_column="track"
) -> dict[str, set[tuple]]:
    """Return the variants covered by the intervals in ``table``, grouped by ``name_column``."""
    sql = f"""SELECT {name_column}, chrom, pos, variant_id FROM {VARIANTS_SQL} JOIN {table} USING (chrom)
        WHERE start_pos < pos AND pos <= end_pos"""
    return _group_by_name(select(folder, sql))


def covered_sites(folder: str) -> dict[str, set[tuple]]:
    """Return the sites covered by each track, omitting tracks that cover none."""
    sql = """SELECT DISTINCT track, chrom, pos
        FROM block_variants JOIN track_intervals USING (chrom)
        WHERE start_pos < pos AND pos <= end_pos"""
    return dict(_group_by_name(select(folder, sql)))


def trait_labels(folder: str) -> dict[str, bool | None]:
    return dict(
        select(
            folder, f"SELECT variant_id, bool_or(qtl) FROM {EVIDENCE_SQL} GROUP BY ALL"
        )
    )


def best_frequencies(folder: str, column: str) -> dict[str, float]:
    sql = f"""SELECT variant_id, max({column}) FROM allele_frequencies
        WHERE {column} BETWEEN 0 AND 1 AND variant_id IS NOT NULL GROUP BY ALL"""
    return dict(select(folder, sql))


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def _group_by_name(rows: list[tuple]) -> dict[str, set[tuple]]:
    groups = defaultdict(set)
    for row in rows:
        groups[row[0]].add(row[1:])
    return groups
