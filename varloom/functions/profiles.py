"""Profiles: bitsets of tracks, stored as arrays of 64-bit words.

A track's *slot* is its zero-based index, which is also its bit position in a profile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def union_profiles(slots: int) -> Column:
    """Aggregate a group's ``profile`` values into their union with a bitwise OR."""
    return F.array(
        *(
            F.expr(f"bit_or(profile[{word}])")
            for word in range(profile_word_count(slots))
        )
    )


def has_slot(slot: int) -> Column:
    """Return true where the bit for ``slot`` is set in ``profile``."""
    return F.expr(f"getbit(profile[{slot // WORD_BITS}], {slot % WORD_BITS}) = 1")


def count_slots(slots: int) -> Column:
    """Count the set bits among the first ``slots`` bits of ``profile``."""
    full_words, remaining_bits = divmod(slots, WORD_BITS)
    words = [f"profile[{word}]" for word in range(full_words)]
    if remaining_bits:
        words.append(f"profile[{full_words}] & {(1 << remaining_bits) - 1}L")
    return F.expr(" + ".join(f"bit_count({word})" for word in words) or "0")


def count_shared_slots(left: str, right: str, slots: int) -> Column:
    """Count the slots set in both profiles."""
    words = range(profile_word_count(slots))
    return F.expr(
        " + ".join(f"bit_count({left}[{word}] & {right}[{word}])" for word in words)
    )


def slots_to_profile(slot_array: str, slots: int) -> Column:
    """Convert an array of slots to a profile."""
    bit_mask = f"shiftleft(1L, slot % {WORD_BITS})"
    words = (
        f"aggregate({slot_array}, 0L, (word, slot) -> word | if(slot div {WORD_BITS} = {n}, {bit_mask}, 0L))"
        for n in range(profile_word_count(slots))
    )
    return F.expr(f"array({', '.join(words)})")


def pack_profiles(matrix: np.ndarray) -> pa.Array:
    """Pack a matrix with one column per slot into profiles marking each row's non-zero entries."""
    num_rows, slots = matrix.shape
    bits = np.zeros((num_rows, profile_word_count(slots) * WORD_BITS), bool)
    bits[:, :slots] = matrix
    return to_list_array(np.packbits(bits, axis=1, bitorder="little").view(np.int64))


def unpack_profiles(profiles: pa.Array, slots: int) -> np.ndarray:
    """Unpack profiles into a binary matrix with one column per slot."""
    words = (
        profiles.flatten().to_numpy().reshape(len(profiles), profile_word_count(slots))
    )
    return np.unpackbits(words.view(np.uint8), axis=1, count=slots, bitorder="little")


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def profile_word_count(slots: int) -> int:
    """Return the number of 64-bit words in a profile with the given number of slots."""
    return max(slots - 1, 0) // WORD_BITS + 1
