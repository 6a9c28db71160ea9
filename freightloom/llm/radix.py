"""Depth-limited most-significant-digit (MSD) radix sort over the suffixes of a byte string."""

import numpy as np

from freightloom.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sliding_byte_view,
    mix64,
    run_starts,
)

_DIGIT_BYTES = 4
# Must be appended to the data, because digits are read as whole machine words.
PADDING = bytes(8)


def sort_multi_owner_groups(
    indices: np.ndarray, keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one radix pass: sort indices by key and keep the groups with more than one owner.

    Returns the remaining indices in key order, and the group id of each.
    """
    order = np.argsort(keys)
    indices = indices[order]
    starts = run_starts(keys[order])
    sorted_owners = owners[indices]
    is_multi_owner = np.minimum.reduceat(sorted_owners, starts) < np.maximum.reduceat(
        sorted_owners, starts
    )
    group_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(indices)))
    keep_mask = is_multi_owner[group_ids]
    return indices[keep_mask], group_ids[keep_mask]


def mark_duplicate_suffixes(
    data: bytes | np.ndarray,
    starts: np.ndarray,
    depth: int,
    owners: np.ndarray,
    leads: np.ndarray,
) -> np.ndarray:
    """Flag suffixes whose first ``depth`` bytes match those of a suffix with a lower owner id.

    ``leads`` holds the sort keys for the first pass and must be equal whenever those bytes are.
    Each later pass refines the groups by the next four bytes. A group is pruned as soon as it has
    a single owner, so most suffixes are never read to the full depth. Bytes are compared exactly,
    so hash collisions cannot cause false matches.
    """
    digits = sliding_byte_view(data, ">u4")
    indices, group_ids = sort_multi_owner_groups(np.arange(len(starts)), leads, owners)
    for offset in range(0, depth, _DIGIT_BYTES):
        excess_bits = 8 * max(0, offset + _DIGIT_BYTES - depth)
        digit = digits[starts[indices] + offset] >> excess_bits
        indices, group_ids = sort_multi_owner_groups(
            indices, group_ids << 32 | digit, owners
        )

    group_starts = run_starts(group_ids)
    min_owners = np.minimum.reduceat(owners[indices], group_starts)
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[indices] = owners[indices] > np.repeat(
        min_owners, np.diff(group_starts, append=len(indices))
    )
    return is_duplicate


def compute_minimizers(
    data: bytes, first: int, n_windows: int, window: int, gram_size: int
) -> np.ndarray:
    """Return the minimizers of ``n_windows`` sliding windows, starting at byte offset ``first``.

    A minimizer is the minimum hash over a window's n-grams of ``gram_size`` bytes. It depends only
    on the window's content, and adjacent windows usually share it.
    """
    grams_per_window = window - gram_size + 1
    n_grams = n_windows + grams_per_window - 1
    words = sliding_byte_view(data, "<u8")[
        first : first + n_grams + gram_size - 1
    ].copy()
    hashes = np.zeros(n_grams, np.uint64)
    for offset in range(0, gram_size, 8):
        hashes ^= hashes >> 29
        hashes += (
            words[offset : offset + n_grams]
            & LOW_BYTE_MASKS[min(8, gram_size - offset)]
        )
        hashes *= GOLDEN_GAMMA
    grams_covered = 1
    while step := min(grams_covered, grams_per_window - grams_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        grams_covered += step
    return hashes


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of a matrix of 64-bit words."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = mix64(hashes + GOLDEN_GAMMA ^ column)
    return hashes
