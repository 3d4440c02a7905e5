"""Suffix array construction by merge sort, with comparisons based on prefix hashes.

Precomputing the polynomial hash of every prefix allows constant-time substring equality checks.
A binary search over those checks finds the longest common prefix (LCP) of two suffixes, and the next
byte determines their order, so a comparison costs O(log depth). A hash collision could misplace a
suffix, so the result is verified against the raw bytes and the sort is retried if it is wrong.
"""

from collections.abc import Callable, Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starload.llm.batches import expand_runs, lengths_to_offsets

# Odd multipliers for hashing modulo 2^64, tried in order.
HASH_BASES = (
    0x9E3779B97F4A7C15,
    0xC2B2AE3D27D4EB4F,
    0xD6E8FEB86659FD93,
    0xA0761D6478BD642F,
)

_LANE_SIZE = 32
_VERIFY_BATCH_SIZE = 1 << 17


def powers(base: int, count: int) -> np.ndarray:
    """Return the first `count` powers of `base` modulo 2^64, starting at exponent 0."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


class HashedSuffixes:
    """Row suffixes of a byte matrix, identified by flat index and compared on their first `depth` bytes.

    Each suffix must have more than `depth` bytes remaining in its row.
    """

    def __init__(self, rows: np.ndarray, depth: int, base: int):
        width = rows.shape[1]
        self.data = rows.ravel()
        self.depth = depth
        self.powers = powers(base, width)
        prefix_hashes = np.zeros(rows.shape, np.uint64)
        np.multiply(
            rows[:, :-1],
            powers(pow(base, -1, 1 << 64), width)[1:],
            out=prefix_hashes[:, 1:],
        )
        np.cumsum(prefix_hashes, axis=1, out=prefix_hashes)
        prefix_hashes *= self.powers
        self.prefixes = prefix_hashes.ravel()

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, capped at `depth`."""
        hash_diff = self.prefixes[left] - self.prefixes[right]
        lcp = np.zeros(len(left), np.int64)
        remaining = self.depth
        while remaining:
            step = (remaining + 1) // 2
            probe = lcp + step
            is_match = (
                self.prefixes[left + probe] - self.prefixes[right + probe]
                == hash_diff * self.powers[probe]
            )
            lcp += is_match * step
            remaining -= step
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix is less than or equal to the corresponding right suffix."""
        lcp = self.common_extension(left, right)
        return (lcp == self.depth) | (self.data[left + lcp] < self.data[right + lcp])


def sort_suffixes(
    rows: np.ndarray,
    starts: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    bases: Iterable[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each contiguous bucket of `starts`. Return the suffix array and a mask of ties with the previous entry."""
    for base in bases:
        suffix_array = merge_sort(
            starts, bucket_sizes, HashedSuffixes(rows, depth, base).in_order
        )
        comparisons = _compare_adjacent_suffixes(rows.ravel(), suffix_array, depth)
        comparisons[lengths_to_offsets(bucket_sizes)[:-1]] = 1
        if (comparisons >= 0).all():
            return suffix_array, comparisons == 0
    raise RuntimeError("suffix hashes collided under every base")


def merge_sort(
    items: np.ndarray, bucket_sizes: np.ndarray, in_order: Callable
) -> np.ndarray:
    """Sort each contiguous bucket with a bottom-up merge sort, vectorized across all merges of a level."""
    items = items.copy()
    bounds = lengths_to_offsets(bucket_sizes)
    run_length = 1
    while (unsorted := np.flatnonzero(bucket_sizes > run_length)).size:
        bucket_idx, pair_idx = expand_runs(
            (bucket_sizes[unsorted] + run_length - 1) // (2 * run_length)
        )
        start = bounds[unsorted][bucket_idx] + pair_idx * 2 * run_length
        _merge_runs(
            items,
            start,
            start + run_length,
            np.minimum(start + 2 * run_length, bounds[unsorted + 1][bucket_idx]),
            in_order,
        )
        run_length *= 2
    return items


def _merge_runs(
    items: np.ndarray,
    start: np.ndarray,
    middle: np.ndarray,
    end: np.ndarray,
    in_order: Callable,
) -> None:
    """Merge pairs of adjacent runs in place, splitting each output into short lanes processed in lockstep."""
    source = items.copy()
    merge_idx, lane_idx = expand_runs((end - start + _LANE_SIZE - 1) // _LANE_SIZE)
    start = start[merge_idx]
    middle = middle[merge_idx]
    end = end[merge_idx]
    lane_offset = lane_idx * _LANE_SIZE

    # Binary search for the merge path split: how many items before each lane come from the left run.
    low = np.maximum(0, lane_offset - (end - middle))
    high = np.minimum(lane_offset, middle - start)
    while (active := np.flatnonzero(low < high)).size:
        probe = (low[active] + high[active]) // 2
        is_too_low = in_order(
            source[start[active] + probe],
            source[middle[active] + lane_offset[active] - probe - 1],
        )
        low[active], high[active] = np.where(
            is_too_low, probe + 1, low[active]
        ), np.where(is_too_low, high[active], probe)

    left = start + low
    right = middle + lane_offset - low
    target = start + lane_offset
    for _ in range(_LANE_SIZE):
        from_left = left < middle
        both_nonempty = np.flatnonzero(from_left & (right < end))
        from_left[both_nonempty] = in_order(
            source[left[both_nonempty]], source[right[both_nonempty]]
        )
        items[target] = source[np.where(from_left, left, right)]
        unfinished = target + 1 < end
        if not unfinished.any():
            break
        next_state = (left + from_left, right + ~from_left, target + 1, middle, end)
        left, right, target, middle, end = (values[unfinished] for values in next_state)


def _compare_adjacent_suffixes(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Compare each suffix bytewise with the previous one, returning -1 (less), 0 (equal) or 1 (greater)."""
    comparisons = np.ones(len(suffix_array), np.int8)
    for start in range(0, len(suffix_array), _VERIFY_BATCH_SIZE):
        batch = suffix_array[start : start + _VERIFY_BATCH_SIZE + 1]
        prefixes = sliding_window_view(data, depth)[batch].view(f"S{depth}").ravel()
        comparisons[start + 1 : start + len(batch)] = np.where(
            prefixes[1:] < prefixes[:-1], -1, prefixes[1:] != prefixes[:-1]
        )
    return comparisons
