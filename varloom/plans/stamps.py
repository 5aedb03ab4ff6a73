"""Fingerprints for detecting blocks whose stored results are stale."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame

from varloom.operators.names import collect_listing
from varloom.operators.variants import filter_by_blocks
from varloom.sources.tables import digest, row_checksum


def compute_block_checksums(
    variants_df: DataFrame, blocks: Collection[str]
) -> dict[str, str]:
    """Compute a row checksum per block, so editing a variant list invalidates only its block."""
    checksums_df = (
        filter_by_blocks(variants_df, blocks).groupBy("block_id").agg(row_checksum())
    )
    checksums = dict(collect_listing(checksums_df, "blocks"))
    return {block: checksums.get(block, "") for block in blocks}


def combine_fingerprints(
    fingerprints: Mapping[str, str], *shared_inputs: Any
) -> dict[str, str]:
    """Combine each block's fingerprint with a digest of the shared inputs and settings."""
    shared_digest = digest(*shared_inputs)
    return {
        block: digest(fingerprint, shared_digest)
        for block, fingerprint in fingerprints.items()
    }
