"""Greedy clumping of scored variants into lead variants more than a given radius apart.

The greedy rule is sequential: a candidate is a lead unless a higher-ranked lead lies within the
radius. To parallelize it, the genome is partitioned into segments with overlapping margins. A
candidate whose status depends on variants beyond the margin is deferred to the next iteration.
Each iteration resolves at least the top-ranked unresolved candidate, so the algorithm terminates
with the exact greedy result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.operators.joins import join_lookup
from varloom.session import materialize

# A task processes at most the distinct positions in 2 ** SEGMENT_BITS bases plus two margins.
SEGMENT_BITS = 22

# Margin width in multiples of the radius. Chains of increasing scores are rarely this long.
MARGIN_RADIUS_MULTIPLIER = 32

_GROUP_KEYS = ("block_id", "chrom")


def with_lead_variants(
    candidates: DataFrame,
    score_col: str,
    radius: int,
    segment_bits: int = SEGMENT_BITS,
    margin_reaches: int = MARGIN_RADIUS_MULTIPLIER,
) -> DataFrame:
    """Add ``lead_pos`` and ``lead_id`` to distinct ``(block_id, chrom, pos, variant_id)`` rows.

    Score ties are broken by lowest position, then by lowest variant id.
    """
    candidates = materialize(candidates, "candidates")
    sort_key = F.struct((-F.col(score_col)).alias("weakness"), "pos", "variant_id")
    # Only the top-ranked candidate at each site can be a lead.
    unresolved = (
        candidates.groupBy(*_GROUP_KEYS, "pos")
        .agg(F.min(sort_key).alias("strongest"))
        .select(*_GROUP_KEYS, "strongest.*")
    )
    lead_dfs = []
    while True:
        classified = materialize(
            _settle(unresolved, radius, segment_bits, margin_reaches), "leads"
        )
        leads = classified.where("is_lead").drop("is_lead")
        lead_dfs.append(leads)
        unresolved = classified.where("NOT is_lead").drop("is_lead")
        if unresolved.isEmpty():
            break
        unresolved = (
            _with_strongest_lead(unresolved, leads, radius)
            .where("lead IS NULL")
            .drop("lead")
        )

    assigned = _with_strongest_lead(
        candidates, reduce(DataFrame.union, lead_dfs), radius
    )
    return assigned.select(
        *candidates.columns,
        F.col("lead.pos").alias("lead_pos"),
        F.col("lead.variant_id").alias("lead_id"),
    )


def _settle(
    sites: DataFrame, radius: int, segment_bits: int, margin_reaches: int
) -> DataFrame:
    """Run one clumping iteration, keeping only confirmed leads (``is_lead``) and unresolved sites."""
    margin = margin_reaches * radius
    unresolved, lead, clumped = range(3)

    def clump_segment(table: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        pos = table["pos"].to_numpy()
        first_pos = table["stretch"][0].as_py() << segment_bits
        last_pos = first_pos + (1 << segment_bits) - 1
        window_starts = np.searchsorted(pos, pos - radius)
        window_ends = np.searchsorted(pos, pos + radius, side="right")
        is_uncertain = (pos - radius < first_pos - margin) | (
            pos + radius > last_pos + margin
        )
        status = np.full(len(pos), unresolved, np.int8)
        for site in np.argsort(table["weakness"].to_numpy(), kind="stable"):
            if status[site] == clumped:
                continue
            if is_uncertain[site]:
                is_uncertain[window_starts[site] : window_ends[site]] = True
            else:
                status[window_starts[site] : window_ends[site]] = clumped
                status[site] = lead
        classified = table.drop_columns("stretch").append_column(
            "is_lead", pa.array(status == lead)
        )
        return classified.filter(
            (status != clumped) & (first_pos <= pos) & (pos <= last_pos)
        )

    segment_ids = F.sequence(
        F.shiftright(F.col("pos") - margin, segment_bits),
        F.shiftright(F.col("pos") + margin, segment_bits),
    )
    return (
        sites.withColumn("stretch", F.explode(segment_ids))
        .groupBy(*_GROUP_KEYS, "stretch")
        .applyInArrow(clump_segment, f"{sites.schema.toDDL()}, is_lead boolean")
    )


def _with_strongest_lead(df: DataFrame, leads: DataFrame, radius: int) -> DataFrame:
    """Add ``lead``: the top-ranked lead within ``radius`` of the row, or null.

    Uses a binned range join. Leads are more than ``radius`` apart, so a bin of about that width
    contains only a few.
    """
    bin_bits, pos = radius.bit_length(), F.col("pos")
    bins = F.sequence(
        F.shiftright(pos - radius, bin_bits), F.shiftright(pos + radius, bin_bits)
    )
    leads_by_bin = (
        leads.withColumn("bin", F.explode(bins))
        .groupBy(*_GROUP_KEYS, "bin")
        .agg(F.collect_list(F.struct("weakness", "pos", "variant_id")).alias("leads"))
    )
    top_lead = F.array_min(
        F.filter("leads", lambda lead: F.abs(lead["pos"] - pos) <= radius)
    )
    joined = join_lookup(
        df.withColumn("bin", F.shiftright(pos, bin_bits)),
        leads_by_bin,
        [*_GROUP_KEYS, "bin"],
    )
    return joined.select(*df.columns, top_lead.alias("lead"))
