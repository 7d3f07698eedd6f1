"""Word shingle sets, sorted from rare to common using a global ordering for the corpus.

A shingle is encoded as a 64-bit integer: a 7-bit frequency rank followed by a hash of its words. The join result is
the same under any ordering, but putting rare shingles first makes unrelated texts unlikely to share a prefix shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    PrefixHashes,
    find_sorted,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
)
from riskloom.llm.batches import Columns, map_batches, split_batches
from riskloom.llm.corpus import find_heavy_hitters
from riskloom.llm.words import hash_words, split_words
from riskloom.runtime import materialize

_HASH_BITS, _MARK_BITS = 56, 23
_WORD_BUCKETS, _MAX_FREQUENT = 2**14, 2**19
# Count a shingle only in batches where at least this many texts contain it. Others are too sparse to be hot keys.
_FREQUENT_IN_BATCH, _BATCH_BYTES = 4, 2**24
# Ranks for frequent shingles start here and increase by one each time the document frequency doubles.
_FREQUENT_RANK = 88
FIRST_FREQUENT = _FREQUENT_RANK << _HASH_BITS
HASH_MASK = 2**_HASH_BITS - 1


class ShingleOrder(NamedTuple):
    """Global ordering of ``width``-word shingles by word frequency, with ``frequent`` shingles ranked last."""

    width: int
    word_levels: np.ndarray
    frequent: np.ndarray
    frequent_levels: np.ndarray
    frequent_marks: np.ndarray


def fit_shingle_order(texts_df: DataFrame, width: int) -> ShingleOrder:
    """Fit the ordering from word and frequent-shingle counts. The result is at most 13 MB for any corpus."""
    counts_df = map_batches(
        texts_df.select("text"),
        partial(_count_frequencies, width=width),
        "is_word boolean, key bigint, n bigint",
    )
    totals_df = materialize(
        counts_df.groupBy("is_word", "key").agg(F.sum("n").alias("n"))
    )
    word_counts = totals_df.filter("is_word").toArrow()
    shingle_counts = (
        find_heavy_hitters(totals_df.filter("NOT is_word"), _MAX_FREQUENT)
        .toArrow()
        .sort_by("key")
    )
    word_levels = np.zeros(_WORD_BUCKETS, np.int64)
    prefilter = np.zeros(2**_MARK_BITS, bool)
    word_levels[word_counts["key"].to_numpy()] = np.log2(word_counts["n"].to_numpy())
    frequent = shingle_counts["key"].to_numpy()
    prefilter[frequent >> (_HASH_BITS - _MARK_BITS)] = True
    return ShingleOrder(
        width,
        word_levels,
        frequent,
        np.log2(shingle_counts["n"].to_numpy()).astype(np.uint8),
        prefilter,
    )


def build_shingle_sets(
    texts: pa.Array, order: ShingleOrder
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingles of each non-null text as a flat array, plus the size of each set."""
    word_hashes, starts, stops, hashes, counts = _extract_shingles(texts, order.width)
    level_sums = lengths_to_offsets(
        order.word_levels[word_hashes.view(np.int64) & (_WORD_BUCKETS - 1)]
    )
    ranks = np.minimum(
        2 * (level_sums[stops] - level_sums[starts]) // order.width, _FREQUENT_RANK - 1
    )
    candidates = np.flatnonzero(
        order.frequent_marks[hashes >> (_HASH_BITS - _MARK_BITS)]
    )
    indices = find_sorted(order.frequent, hashes[candidates])
    ranks[candidates[indices >= 0]] = (
        _FREQUENT_RANK + order.frequent_levels[indices[indices >= 0]]
    )
    return _sort_and_deduplicate(ranks << _HASH_BITS | hashes, counts)


def estimate_document_frequencies(shingles: np.ndarray) -> np.ndarray:
    """Return the approximate document frequency of each frequent shingle, and 0 for all other shingles."""
    return np.where(
        shingles >= FIRST_FREQUENT,
        np.exp2((shingles >> _HASH_BITS) - _FREQUENT_RANK),
        0,
    )


def _extract_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Return the word hashes, each shingle's start and stop word offsets and hash, and the shingle count per text."""
    words, lengths = split_words(texts)
    word_hashes = hash_words(words)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    stops = starts + np.repeat(np.minimum(lengths, width), counts)
    hashes = mix64(PrefixHashes(word_hashes).between(starts, stops)) >> (
        64 - _HASH_BITS
    )
    return word_hashes, starts, stops, hashes.view(np.int64), counts


def _sort_and_deduplicate(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(counts)
    for segment in np.split(values, offsets[1:-1]):
        segment.sort()
    unique_indices = run_offsets(lengths_to_segment_ids(counts), values)[:-1]
    return values[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))


def _count_frequencies(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    word_counts = np.zeros(_WORD_BUCKETS, np.int64)
    for batch in split_batches(batches, _BATCH_BYTES):
        shingle_sets = []
        for chunk in split_batches([batch]):
            word_hashes, _, _, hashes, counts = _extract_shingles(chunk["text"], width)
            word_counts += np.bincount(
                word_hashes.view(np.int64) & (_WORD_BUCKETS - 1),
                minlength=_WORD_BUCKETS,
            )
            shingle_sets.append(_sort_and_deduplicate(hashes, counts)[0])
        shingles, doc_counts = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        is_frequent = doc_counts >= _FREQUENT_IN_BATCH
        yield np.full(is_frequent.sum(), False), shingles[is_frequent], doc_counts[
            is_frequent
        ]
    nonempty_buckets = np.flatnonzero(word_counts)
    yield np.full(len(nonempty_buckets), True), nonempty_buckets, word_counts[
        nonempty_buckets
    ]
