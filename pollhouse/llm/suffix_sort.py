"""Suffix sorting by mergesort, with comparisons that take logarithmic time.

Polynomial prefix hashes give the hash of any substring in constant time, so a binary search finds
the longest common prefix (LCP) of two suffixes, and the next byte decides their order. Because
hashes can collide, the result is verified by comparing the bytes of adjacent suffixes, which is
enough to prove the whole order. If verification fails, the sort is retried with another base.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pollhouse.llm.arrays import chunk_by_weight, concat_ranges, run_start_mask

_PRIME = 2**31 - 1
_PAIRS_PER_BATCH = 1 << 14


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts`, truncated to `lengths`.

    Returns the sorted indices and a mask of the suffixes that equal their predecessor. `bases` are
    the hash bases to try.
    """
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, bool)
    data = np.concatenate([data, np.zeros(lengths.max() + 8, np.uint8)])
    # Bucket by leading bytes, so that only suffixes in the same bucket need to be compared.
    words = np.ndarray(len(data) - 7, ">u8", data, strides=1)
    bucket_keys = words[starts] >> np.uint64(8 * max(0, 8 - lengths.min()))
    order = np.argsort(bucket_keys)
    is_bucket_start = run_start_mask(bucket_keys[order])
    successor_idx = np.flatnonzero(~is_bucket_start)
    for base in bases or _random_bases():
        suffixes = _HashedSuffixes(data, starts, lengths, base)
        _mergesort(suffixes, order, np.flatnonzero(is_bucket_start))
        signs = suffixes.compare_bytes(order[successor_idx - 1], order[successor_idx])
        if (signs <= 0).all():
            equals_previous = np.zeros(len(order), bool)
            equals_previous[successor_idx] = signs == 0
            return order, equals_previous
    raise ValueError("The hashes collided for every base")


class _HashedSuffixes:
    """Vectorized suffix comparator: negative where the left suffix sorts first, 0 where equal."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self._data = data
        self._starts = starts
        self._lengths = lengths
        powers = np.ones(1, np.int64)
        while len(powers) < len(data):
            next_powers = powers[: len(data) - len(powers)] * pow(
                base, len(powers), _PRIME
            )
            powers = np.concatenate([powers, _mod_prime(next_powers)])
        self._powers = powers
        self._prefixes = np.concatenate(
            [[0], _mod_prime(np.cumsum(_mod_prime(powers * data)))]
        )

    def compare(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        return self._signs(left_idx, right_idx, self._hashed_extension)

    def compare_bytes(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        return self._signs(left_idx, right_idx, self._true_extension)

    def _signs(
        self, left_idx: np.ndarray, right_idx: np.ndarray, compute_lcp
    ) -> np.ndarray:
        signs = np.empty(len(left_idx), np.int64)
        for offset in range(0, len(left_idx), _PAIRS_PER_BATCH):
            batch = slice(offset, offset + _PAIRS_PER_BATCH)
            left = self._starts[left_idx[batch]]
            right = self._starts[right_idx[batch]]
            left_len = self._lengths[left_idx[batch]]
            right_len = self._lengths[right_idx[batch]]
            limit = np.minimum(left_len, right_len)
            lcp = compute_lcp(left, right, limit)
            byte_diff = (
                self._data[left + lcp].astype(np.int64) - self._data[right + lcp]
            )
            signs[batch] = np.where(lcp == limit, left_len - right_len, byte_diff)
        return signs

    def _hashed_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Compute LCP lengths by hash. Most pairs are duplicates, so try the full length first."""
        lcp = limit.copy()
        unequal = np.flatnonzero(~self._hashes_agree(left, right, limit))
        left = left[unequal]
        right = right[unequal]
        limit = limit[unequal]
        matched_len = np.zeros(len(unequal), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            probe_len = np.minimum(matched_len + (1 << bit), limit)
            matched_len += self._hashes_agree(left, right, probe_len) * (1 << bit)
        lcp[unequal] = matched_len
        return lcp

    def _hashes_agree(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        prefixes, powers = self._prefixes, self._powers
        hash_diff = (prefixes[left + length] - prefixes[left]) * powers[right]
        hash_diff -= (prefixes[right + length] - prefixes[right]) * powers[left]
        return _mod_prime(hash_diff) == 0

    def _true_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        lcp = np.empty(len(left), np.int64)
        windows = sliding_window_view(self._data, limit.max() + 1)
        for chunk in chunk_by_weight(np.full(len(left), windows.shape[1]), 1 << 20):
            is_mismatch = windows[left[chunk]] != windows[right[chunk]]
            is_mismatch[:, -1] = True
            lcp[chunk] = is_mismatch.argmax(1)
        return np.minimum(lcp, limit)


def _mergesort(
    suffixes: _HashedSuffixes, order: np.ndarray, bucket_starts: np.ndarray
) -> None:
    """Mergesort each bucket of `order` in place, bottom-up, vectorizing merges of equal width."""
    sizes = np.diff(bucket_starts, append=len(order))
    width = 1
    while (is_unsorted := sizes > width).any():
        bucket_starts = bucket_starts[is_unsorted]
        sizes = sizes[is_unsorted]
        n_merges = (sizes + width - 1) // (2 * width)
        midpoints = (
            np.repeat(bucket_starts, n_merges)
            + 2 * width * concat_ranges(0, n_merges)
            + width
        )
        right_sizes = np.minimum(
            width, np.repeat(bucket_starts + sizes, n_merges) - midpoints
        )
        needs_merge = suffixes.compare(order[midpoints - 1], order[midpoints]) > 0
        _merge(suffixes, order, midpoints[needs_merge], width, right_sizes[needs_merge])
        width *= 2


def _merge(
    suffixes: _HashedSuffixes,
    order: np.ndarray,
    midpoints: np.ndarray,
    width: int,
    right_sizes: np.ndarray,
) -> None:
    """Merge the sorted run of `width` suffixes before each midpoint with the run starting there.

    Each suffix in the right run is ranked in the left run by binary search. Suffixes are processed
    in halving strides, so each search is bounded by two known ranks, which keeps the merge linear.
    """
    offsets = concat_ranges(0, right_sizes)
    left_starts = np.repeat(midpoints - width, right_sizes)
    n_remaining = np.repeat(right_sizes, right_sizes) - offsets - 1
    right_suffixes = order[left_starts + width + offsets]
    strides = (offsets + 1) & -(offsets + 1)
    ranks = np.zeros(len(offsets), np.int64)
    for bit in reversed(range(width.bit_length())):
        stride = 1 << bit
        current = np.flatnonzero(strides == stride)
        low = np.where(
            offsets[current] >= stride, ranks.take(current - stride, mode="clip"), 0
        )
        high = np.where(
            n_remaining[current] >= stride,
            ranks.take(current + stride, mode="clip"),
            width,
        )
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            query_idx = current[active]
            is_after = (
                suffixes.compare(
                    order[left_starts[query_idx] + mid], right_suffixes[query_idx]
                )
                <= 0
            )
            low[active[is_after]] = mid[is_after] + 1
            high[active[~is_after]] = mid[~is_after]
        ranks[current] = low

    targets = left_starts + offsets + ranks
    is_taken = np.zeros(len(order), bool)
    is_taken[targets] = True
    slots = concat_ranges(midpoints - width, width + right_sizes)
    order[slots[~is_taken[slots]]] = order[
        concat_ranges(midpoints - width, np.full(len(midpoints), width))
    ]
    order[targets] = right_suffixes


def _mod_prime(values: np.ndarray) -> np.ndarray:
    """Return `values` modulo `_PRIME`. In NumPy, dividing by a constant is much faster than `%`."""
    return values - values // _PRIME * _PRIME


def _random_bases() -> Iterator[int]:
    rng = np.random.default_rng(0)
    while True:
        yield int(rng.integers(256, _PRIME))
