"""Suffix, longest-common-prefix (LCP) and longest-previous-factor arrays for a single task."""

import numpy as np


def uint64_window_view(data: np.ndarray) -> np.ndarray:
    """Return each 8-byte sliding window as a big-endian uint64, preserving lexicographic order."""
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the sort order, as indices into
    ``starts``, and the LCP array. Each pass sorts the remaining ties by their next few bytes.
    """
    windows = uint64_window_view(data)
    order = np.arange(len(starts))
    lcp = np.full(len(starts), depth, np.int32)
    lcp[:1] = 0
    # Each sort key packs the tie group id into the high bits and as many bytes as fit below it.
    step = (64 - len(starts).bit_length()) // 8
    ranks = order.copy()
    suffixes = order.copy()
    is_group_start = lcp == 0
    for offset in range(0, depth, step):
        width = min(step, depth - offset)
        keys = windows[offset:][starts[suffixes]] >> np.uint64(64 - 8 * width)
        keys |= np.cumsum(is_group_start, dtype=np.uint64) << np.uint64(8 * width)
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        permutation = np.argsort(keys, kind="stable" if offset else None)
        keys = keys[permutation]
        suffixes = suffixes[permutation]

        splits = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_group_start[1:]) + 1
        byte_values = np.uint64(256) ** np.arange(width, dtype=np.uint64)
        unmatched_bytes = np.searchsorted(
            byte_values, keys[splits] ^ keys[splits - 1], "right"
        )
        lcp[ranks[splits]] = offset + width - unmatched_bytes
        is_group_start[splits] = True

        order[ranks] = suffixes
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        ranks = ranks[is_tied]
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """For each sorted suffix, return the length of its longest prefix that also occurs earlier.

    The longest match is with the previous or the next suffix at a smaller position (Crochemore
    and Ilie, 2008). Matches shorter than ``min_length`` are pruned and reported as 0.
    """
    previous = _match_previous_smaller(positions, lcp, min_length)
    following = _match_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(previous, following[::-1])


def _match_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the previous one at a smaller position, by pointer jumping."""
    pointers = np.arange(-1, len(positions) - 1)
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
