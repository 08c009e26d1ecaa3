"""Sort one bucket of suffixes with a difference cover (Kärkkäinen, 2007).

Suffixes are sorted by their first ``PERIOD`` bytes only. For any two positions there is a shift
below ``PERIOD`` that maps both into the cover sample, so remaining ties are broken by comparing two
precomputed sample ranks. No suffix is ever copied, and memory doesn't depend on the match length.
"""

from __future__ import annotations

import numpy as np

from shelfspark.llm.arrays import changes, ragged_range, find_runs, find_tied_positions

PERIOD = 21
# Every residue modulo the period is a difference of two of these values.
DIFFERENCE_COVER = (0, 1, 4, 14, 16)

_SHIFTS_TO_COVER = [
    {(member - residue) % PERIOD for member in DIFFERENCE_COVER}
    for residue in range(PERIOD)
]
_SHIFTS = np.array(
    [[min(left & right) for right in _SHIFTS_TO_COVER] for left in _SHIFTS_TO_COVER]
)
_IN_COVER = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)


def uint64_prefix_keys(text: bytes, padding: int = 0) -> np.ndarray:
    """Encode the eight bytes at each position as a uint64 sort key, zero-padded past the end."""
    padded = b"".join([text, bytes(padding + 8)])
    return np.ndarray(len(text) + padding, ">u8", padded, strides=(1,)).astype(
        np.uint64
    )


def sort_suffixes(
    text: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts``, which must be ascending, by their first ``depth`` bytes.

    Returns the sorted positions and a mask of the suffixes that differ from their predecessor
    within those bytes.
    """
    prefix_keys = uint64_prefix_keys(text, PERIOD + depth)
    order, is_group_start = _sort_by_prefix(prefix_keys, starts, min(depth, PERIOD))
    tied_idx = find_tied_positions(is_group_start)
    if depth <= PERIOD or not len(tied_idx):
        return order, is_group_start
    ranks = _sample_ranks(prefix_keys, np.sort(order[tied_idx]), depth)
    order[tied_idx] = _resolve_ties(order[tied_idx], is_group_start[tied_idx], ranks)
    recheck_idx = np.flatnonzero(~is_group_start)
    current = order[recheck_idx]
    previous = order[recheck_idx - 1]
    differs = np.zeros(len(recheck_idx), bool)
    for offset in (*range(PERIOD, depth - 8, 8), depth - 8):
        differs |= prefix_keys[current + offset] != prefix_keys[previous + offset]
    is_group_start[recheck_idx] = differs
    return order, is_group_start


def _sort_within_groups(
    is_group_start: np.ndarray, digits: np.ndarray, digit_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that sorts each group by its digits, and a mask of subgroup starts.

    Group, digit and index are packed into one key, as sorting values is faster than ``argsort``.
    """
    index_bits = len(digits).bit_length()
    keys = digits
    if is_group_start[1:].any():
        keys |= (np.cumsum(is_group_start).view(np.uint64) - 1) << digit_bits
    keys <<= index_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    return keys.view(np.int64) & ((1 << index_bits) - 1), changes(keys >> index_bits)


def _sort_by_prefix(
    prefix_keys: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run an MSD radix sort, consuming as many bytes per pass as fit in the packed keys."""
    order = starts.copy()
    is_group_start = np.zeros(len(starts), bool)
    is_group_start[:1] = True
    active_idx = np.arange(len(starts))
    active_starts = starts
    active_boundaries = is_group_start
    sorted_bytes = 0
    while sorted_bytes < depth and len(active_idx):
        group_bits = (int(np.count_nonzero(active_boundaries)) - 1).bit_length()
        step = min(
            (64 - len(active_idx).bit_length() - group_bits) // 8, depth - sorted_bytes
        )
        digits = prefix_keys[sorted_bytes:].take(active_starts) >> (64 - 8 * step)
        permutation, active_boundaries = _sort_within_groups(
            active_boundaries, digits, 8 * step
        )
        active_starts = active_starts.take(permutation)
        order[active_idx], is_group_start[active_idx] = active_starts, active_boundaries
        tied_idx = find_tied_positions(active_boundaries)
        active_idx = active_idx[tied_idx]
        active_starts = active_starts[tied_idx]
        active_boundaries = active_boundaries[tied_idx]
        sorted_bytes += step
    return order, is_group_start


def _sample_ranks(
    prefix_keys: np.ndarray, tied_starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the rank of every cover suffix reachable from a tied suffix, indexed by position."""
    lengths = np.minimum(np.diff(tied_starts, append=tied_starts[-1] + PERIOD), PERIOD)
    reachable = ragged_range(tied_starts, lengths)
    order, is_group_start = _sort_by_prefix(
        prefix_keys, reachable[_IN_COVER[reachable % PERIOD]], depth
    )
    ranks = np.empty(len(prefix_keys), np.int32)
    ranks[order] = np.cumsum(is_group_start)
    return ranks


def _resolve_ties(
    order: np.ndarray, is_group_start: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Sort all tied groups at once by three-way quicksort, with two rank lookups per comparison."""
    active_idx = np.arange(len(order))
    while len(active_idx):
        starts = order[active_idx]
        first_idx, sizes = find_runs(is_group_start)
        pivots = np.repeat(starts[first_idx + sizes // 2], sizes)
        shifts = _SHIFTS[starts % PERIOD, pivots % PERIOD]
        comparisons = np.sign(ranks[starts + shifts] - ranks[pivots + shifts])
        permutation, is_group_start = _sort_within_groups(
            is_group_start, (comparisons + 1).astype(np.uint64), 2
        )
        order[active_idx] = starts[permutation]
        tied_idx = find_tied_positions(is_group_start)
        tied_idx = tied_idx[comparisons[permutation[tied_idx]] != 0]
        active_idx = active_idx[tied_idx]
        is_group_start = is_group_start[tied_idx]
    return order
