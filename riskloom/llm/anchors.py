"""Partition fixed-length text windows into buckets so that identical windows share a bucket.

A window's *anchor* (minimizer) is its quarter-length substring with the lowest hash, and that hash is the bucket key.
Adjacent windows usually share an anchor, so they are shuffled as a single *run* without duplicating their bytes.
Known hot buckets are split to reduce skew: their windows are rekeyed by a longer *core* shared by up to 16 windows,
and if that key is also hot, by each window's full content. A key always depends only on the window's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import (
    PrefixHashes,
    find_sorted,
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_by_size,
    concat_ranges,
    run_offsets,
)

_BLOCK_BYTES, _RUNS_PER_BATCH = 2**16, 2**16
_POSITION_BITS = np.uint64(2**24 - 1)
_WINDOWS_PER_CORE = (16, 1)


class RunBatch(NamedTuple):
    """Parallel arrays holding each run's start offset, window count, anchor offset and bucket key."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    key: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> RunBatch:
        return RunBatch(*[field[indexer] for field in self])


def iter_bucketed_runs(
    data: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    length: int,
    hot_keys: np.ndarray,
) -> Iterator[RunBatch]:
    """Split spans of ``counts`` windows at ``starts`` into bounded batches of runs. ``hot_keys`` must be sorted."""
    pending, num_runs = [], 0
    for block in _iter_blocks(data, starts, counts, length):
        for runs in block.uncrowded_runs(hot_keys):
            pending.append(block.located(runs))
            num_runs += len(runs.key)
        if num_runs >= _RUNS_PER_BATCH:
            yield _concat_runs(pending)
            pending, num_runs = [], 0
    if pending:
        yield _concat_runs(pending)


def iter_splittable_runs(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the key and content hash of every run in a splittable bucket, for hot key detection."""
    for block in _iter_blocks(data, starts, counts, length):
        anchor_runs = block.anchored_runs()
        for runs in [
            anchor_runs,
            *[
                block.split_by_core(anchor_runs, windows)
                for windows in _WINDOWS_PER_CORE[:-1]
            ],
        ]:
            yield runs.key, block.hashes.between(
                runs.start, runs.start + runs.count + length - 1
            ).view(np.int64)


class _HashedBlock:
    """Prefix hashes over the concatenated bytes of several window spans."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int
    ):
        stops = starts + counts + length - 1
        self.origins = starts
        self.counts = counts
        self.length = length
        self.offsets = lengths_to_offsets(stops - starts)[:-1]
        spans = [data[start:stop] for start, stop in zip(starts, stops, strict=True)]
        self.hashes = PrefixHashes(np.concatenate(spans))

    def anchored_runs(self) -> RunBatch:
        anchor_length = max(1, self.length // 4)
        ngram_hashes = self.hashes.sliding(anchor_length)
        indexed_hashes = (ngram_hashes & ~_POSITION_BITS) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(indexed_hashes, self.length - anchor_length + 1)
        boundaries = np.union1d(
            run_offsets(minimizers), [self.offsets, self.offsets + self.counts]
        )
        anchors = (minimizers[boundaries[:-1]] & _POSITION_BITS).view(np.int64)
        runs = RunBatch(
            boundaries[:-1],
            np.diff(boundaries),
            anchors,
            ngram_hashes[anchors].view(np.int64),
        )
        return runs.take(
            runs.start < (self.offsets + self.counts)[self._stretch_of(runs)]
        )

    def uncrowded_runs(self, hot_keys: np.ndarray) -> Iterator[RunBatch]:
        runs = self.anchored_runs()
        for windows_per_core in _WINDOWS_PER_CORE:
            is_hot = find_sorted(hot_keys, runs.key) >= 0
            if not is_hot.any():
                break
            yield runs.take(~is_hot)
            runs = self.split_by_core(runs.take(is_hot), windows_per_core)
        yield runs

    def split_by_core(self, runs: RunBatch, windows_per_core: int) -> RunBatch:
        """Group each run's windows by distance from the anchor, and key each group by a hash of its shared bytes."""
        starts = concat_ranges(runs.start, runs.count)
        run_ids = lengths_to_segment_ids(runs.count)
        cores = starts + (runs.anchor[run_ids] - starts) % windows_per_core
        boundaries = run_offsets(run_ids, cores)
        first_idx = boundaries[:-1]
        keys = self.hashes.between(
            cores[first_idx],
            cores[first_idx] + max(1, self.length - windows_per_core + 1),
        )
        return RunBatch(
            starts[first_idx],
            np.diff(boundaries),
            runs.anchor[run_ids[first_idx]],
            keys.view(np.int64),
        )

    def located(self, runs: RunBatch) -> RunBatch:
        """Convert the runs' block-relative offsets to offsets in the original data."""
        shift = (self.origins - self.offsets)[self._stretch_of(runs)]
        return RunBatch(runs.start + shift, runs.count, runs.anchor + shift, runs.key)

    def _stretch_of(self, runs: RunBatch) -> np.ndarray:
        return np.searchsorted(self.offsets, runs.start, side="right") - 1


def _iter_blocks(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int
) -> Iterator[_HashedBlock]:
    """Split long spans and combine short ones into blocks, so memory use is independent of text length."""
    num_chunks = -(-counts // _BLOCK_BYTES)
    offsets = concat_ranges(np.zeros_like(num_chunks), num_chunks) * _BLOCK_BYTES
    span_ids = lengths_to_segment_ids(num_chunks)
    starts = starts[span_ids] + offsets
    counts = np.minimum(counts[span_ids] - offsets, _BLOCK_BYTES)
    for block_slice in chunk_by_size(counts + length, _BLOCK_BYTES):
        yield _HashedBlock(data, starts[block_slice], counts[block_slice], length)


def _concat_runs(batches: list[RunBatch]) -> RunBatch:
    return RunBatch(*map(np.concatenate, zip(*batches, strict=True)))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
