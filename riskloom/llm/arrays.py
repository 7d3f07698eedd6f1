"""NumPy helpers for vectorized processing of concatenated texts within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

HASH_BASE = 0x9E3779B97F4A7C15


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items. A chunk may exceed ``target_size``, but by less than its last item's size."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    ):
        yield slice(start, stop)


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > max_stops[:-1]
    return starts[is_gap[:-1]], max_stops[is_gap[1:]]


def find_sorted(sorted_values: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Return the index of each ``sought`` value in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(sought), -1)
    indices = np.minimum(np.searchsorted(sorted_values, sought), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == sought, indices, -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class PrefixHashes:
    """Polynomial prefix hashes modulo 2**64, for hashing any range of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray, base: int = HASH_BASE):
        size = len(symbols) + 1
        self.sums = _compute_powers(base, size)
        self.sums[0] = 0
        self.sums[1:] *= symbols
        np.cumsum(self.sums, out=self.sums)
        self.inverse_powers = _compute_powers(pow(base, -1, 2**64), size)

    def between(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        """Return the position-independent hash of each half-open range."""
        return (self.sums[stops] - self.sums[starts]) * self.inverse_powers[starts]

    def sliding(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` symbols."""
        return self.between(slice(None, -width), slice(width, None))


def _compute_powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2**64. An outer product is faster than a cumulative one."""
    exps = np.arange(int(count**0.5) + 1, dtype=np.uint64)
    return np.outer(
        np.uint64(pow(base, len(exps), 2**64)) ** exps, np.uint64(base) ** exps
    ).ravel()[:count]
