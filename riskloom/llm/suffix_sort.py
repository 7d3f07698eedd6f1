"""Suffix sorting with hash-based comparisons.

Two suffixes are ordered by their first differing byte. A binary search over polynomial prefix hashes finds that
byte in logarithmic time, and a bottom-up merge sort vectorises the comparisons across many buckets. A hash
collision could misplace a suffix, so the final order is verified against the raw bytes and the sort is retried
with a different hash base if verification fails.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from riskloom.llm.arrays import HASH_BASE, PrefixHashes, concat_ranges, run_offsets

_HASH_BASES = tuple(pow(HASH_BASE, exponent, 2**64) for exponent in (1, 3, 5, 7))


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    bases: Iterable[int] = _HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by bucket, then by their first ``depth`` bytes.

    Return the suffix array and a mask of the entries that match the next entry on both sort keys.
    ``data`` must contain at least ``depth`` bytes from each start position.
    """
    bucket_order = np.argsort(buckets, kind="stable")
    starts = starts[bucket_order]
    buckets = buckets[bucket_order]
    pair_indices = np.flatnonzero(buckets[1:] == buckets[:-1])
    prefixes = np.ndarray(
        len(data) - depth + 1, f"S{depth}", np.ascontiguousarray(data), strides=1
    )
    for base in bases:
        suffixes = _mergesort(
            starts, np.diff(run_offsets(buckets)), SuffixComparator(data, depth, base)
        )
        left_prefixes = prefixes[suffixes[pair_indices]]
        right_prefixes = prefixes[suffixes[pair_indices + 1]]
        if (left_prefixes <= right_prefixes).all():
            equal_to_next = np.zeros(len(starts), bool)
            equal_to_next[pair_indices] = left_prefixes == right_prefixes
            return suffixes, equal_to_next[:-1]
    raise RuntimeError("Suffixes collided under every hash base")


class SuffixComparator:
    """Compares pairs of suffixes from one byte array by their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int, base: int = HASH_BASE):
        self.data = data
        self.depth = depth
        self.hashes = PrefixHashes(data, base)

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair in bytes, capped at ``limit``."""
        sums = self.hashes.sums
        scale = self.hashes.inverse_powers
        left_sum = sums[left]
        left_scale = scale[left]
        right_sum = sums[right]
        right_scale = scale[right]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(limit.bit_length())):
            probe = np.minimum(lcp + (1 << bit), limit)
            is_match = (sums[left + probe] - left_sum) * left_scale == (
                sums[right + probe] - right_sum
            ) * right_scale
            lcp += (probe - lcp) * is_match
        return lcp

    def not_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(left, right, self.depth - 1)
        return self.data[left + lcp] <= self.data[right + lcp]


def _mergesort(
    starts: np.ndarray, bucket_sizes: np.ndarray, order: SuffixComparator
) -> np.ndarray:
    """Sort all buckets. Each pass merges adjacent runs by binary searching the left run for each right-run suffix."""
    suffixes = starts.copy()
    index_in_bucket = concat_ranges(np.zeros_like(bucket_sizes), bucket_sizes)
    width = 1
    while width < bucket_sizes.max(initial=0):
        in_right_run = (index_in_bucket & width) > 0
        right = np.flatnonzero(in_right_run)
        right_suffixes = suffixes[right]
        left_starts = right - index_in_bucket[right] % (2 * width)
        insert_offsets = np.zeros(len(right), np.int64)
        for step in [*(width >> shift for shift in range(1, width.bit_length())), 1]:
            insert_offsets += step * order.not_after(
                suffixes[left_starts + insert_offsets + step - 1], right_suffixes
            )
        # Only a hash collision can put insertion points out of order. Force them to be monotonic so that no suffix
        # is overwritten and verification can detect the error.
        targets = (
            right
            - width
            - left_starts
            + np.maximum.accumulate(left_starts + insert_offsets)
        )
        is_free = np.ones(len(suffixes), bool)
        is_free[targets] = False
        suffixes[is_free] = suffixes[~in_right_run]
        suffixes[targets] = right_suffixes
        width *= 2
    return suffixes
