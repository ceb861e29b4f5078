"""Suffix array and longest-common-prefix (LCP) array construction in linear memory.

`symbols` is an array of 64-bit integers that must end with a unique sentinel.
"""

import numpy as np

from citytally.llm.arrays import run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling, where each pass re-sorts only the suffixes that are still tied (Larsson
    and Sadakane, "Faster suffix sorting", 2007). For typical prose, few remain after two passes.
    """
    size = len(symbols)
    order = np.argsort(symbols)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys, prefix_length = symbols[order], 1
    while len(tied):
        is_run_start = run_start_mask(keys)
        rank[order[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        key_order = np.argsort(keys)
        order[tied], keys = suffixes[key_order], keys[key_order]
        prefix_length *= 2
    return order


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in `suffix_array` with its predecessor.

    If a pair of adjacent suffixes is the previous position's pair minus a shared first symbol, it
    is reducible: both matches end at the same position. Only irreducible pairs are compared, and
    their LCP lengths sum to O(n log n) (Kärkkäinen, Manzini and Puglisi,
    "Permuted longest-common-prefix array", 2009).
    """
    positions = np.arange(len(symbols))
    predecessor = np.empty_like(positions)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    distance = predecessor - positions
    matches = (symbols == symbols[predecessor]) & (distance != 0)
    reducible = np.roll(matches, 1) & ~run_start_mask(distance)

    ends = positions.copy()
    active = np.flatnonzero(matches & ~reducible)
    width = 1
    ends[active] += 1
    while len(active):
        window = ends[active, None] + np.arange(width)
        predecessor_window = window + distance[active, None]
        equal = symbols.take(window, mode="clip") == symbols.take(
            predecessor_window, mode="clip"
        )
        match_lengths = np.logical_and.accumulate(equal, axis=1).sum(axis=1)
        ends[active] += match_lengths
        active = active[match_lengths == width]
        width = min(2 * width, len(symbols) // max(len(active), 1))
    return (np.maximum.accumulate(ends) - positions)[suffix_array]


def find_longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    This equals the depth of the innermost LCP interval containing that position's suffix.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    lengths = np.empty_like(suffix_array)
    lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return lengths
