"""Exchange clustering of words to maximize the likelihood of a class bigram model.

Implements the exchange algorithm of Kneser and Ney (1993), distributed following Uszkoreit and Brants (2008). Bigram
counts stay on the executors, with one row per clustering *unit*. In each round, tasks count the class bigrams and
then reassign a third of the units to the class with the largest likelihood gain. Reassigning all units at once would
cause oscillation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_by_size,
    run_offsets,
)
from riskloom.llm.batches import Columns, map_batches
from riskloom.runtime import store

# Neighbours are encoded as 2 * unit for a successor and 2 * unit + 1 for a predecessor.
CONTEXTS_SCHEMA = "unit int, neighbours array<int>, counts array<bigint>"
_ROUNDS_PER_SWEEP = 3
_UNITS_PER_BATCH = 128
_NEIGHBOURS_PER_SLICE = 2**16


def count_successors(
    first: np.ndarray, second: np.ndarray, salt_buckets: np.ndarray
) -> Columns:
    """Count each unit's successors in the bigrams ``(first[i], second[i])``, as ``CONTEXTS_SCHEMA`` rows.

    A frequent unit's successors are salted across ``salt_buckets[unit]`` buckets so that no single task has to
    aggregate them all. The salted key is ``unit + salt * unit_count``.
    """
    bigrams, counts = np.unique(
        first.astype(np.int64) << 32 | second, return_counts=True
    )
    first = (bigrams >> 32).astype(np.int32)
    second = bigrams.astype(np.int32)
    return _group_by_unit(
        first + len(salt_buckets) * (second % salt_buckets[first]), 2 * second, counts
    )


def merge_contexts(successors: DataFrame, unit_count: int) -> DataFrame:
    """Aggregate the output of ``count_successors``, and store one row per unit with its successors and predecessors.

    Predecessors are derived by transposing only the aggregated counts. The first shuffle therefore carries each
    distinct bigram once per batch, and the second is bounded by the number of units, regardless of corpus size.
    """
    contexts = successors
    for merge_fn in (_merge_and_transpose, _merge_counts):
        sorted_contexts = contexts.repartition("unit").sortWithinPartitions("unit")
        contexts = map_batches(
            sorted_contexts, partial(merge_fn, unit_count=unit_count), CONTEXTS_SCHEMA
        )
    return store(contexts)


def count_class_bigrams(
    contexts: DataFrame, classes: np.ndarray, class_count: int
) -> np.ndarray:
    """Return a matrix whose entry ``[i, j]`` counts how often class ``i`` is followed by class ``j``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros((class_count, class_count))
        for batch in _split_context_batches(batches):
            np.add.at(
                total,
                classes[batch["unit"].to_numpy()],
                _profiles(batch, classes, class_count)[0],
            )
        yield np.flatnonzero(total), total[total > 0]

    cells = (
        map_batches(contexts, count_partition, "cell int, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return np.bincount(
        cells[0].to_numpy(), cells[1].to_numpy(), class_count**2
    ).reshape(class_count, class_count)


def run_exchange_clustering(
    contexts: DataFrame, classes: np.ndarray, class_count: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Refine the initial ``classes``, and return the best assignment found with its class bigram counts.

    Each unit can move once per sweep. Class 0 is reserved: no unit enters or leaves it.
    """
    best = classes, (bigrams := count_class_bigrams(contexts, classes, class_count))
    for round_index in range(_ROUNDS_PER_SWEEP * sweeps):
        active_contexts = contexts.filter(
            col("unit") % _ROUNDS_PER_SWEEP == round_index % _ROUNDS_PER_SWEEP
        )
        moves = map_batches(
            active_contexts,
            partial(_propose_moves, classes=classes, bigrams=bigrams),
            "unit int, class int",
        ).toArrow()
        if moves.num_rows:
            classes = classes.copy()
            classes[moves["unit"].to_numpy()] = moves["class"].to_numpy()
            bigrams = count_class_bigrams(contexts, classes, class_count)
            best = max(
                best, (classes, bigrams), key=lambda state: log_likelihood(state[1])
            )
    return best


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return a class bigram model's training log-likelihood, omitting terms independent of the class assignment."""
    return _x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=1)).sum()


def find_best_class(
    bigrams: np.ndarray,
    current_class: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: float,
) -> int:
    """Return the class with the largest likelihood gain for a unit.

    ``next_counts`` and ``prev_counts`` count its successors and predecessors by class. Both include ``self_loops``.
    """
    next_counts = next_counts.copy()
    prev_counts = prev_counts.copy()
    base_counts = bigrams.astype(float)
    unit_total = next_counts.sum()
    class_totals = bigrams.sum(axis=1) - unit_total * (
        np.arange(len(next_counts)) == current_class
    )
    next_counts[current_class] -= self_loops
    prev_counts[current_class] -= self_loops
    base_counts[current_class] -= next_counts
    base_counts[:, current_class] -= prev_counts
    base_counts[current_class, current_class] -= self_loops
    baseline = _x_log_x(base_counts)
    row_gains = _x_log_x(base_counts + next_counts) - baseline
    col_gains = _x_log_x(base_counts + prev_counts[:, None]) - baseline
    diagonal_gains = (
        _x_log_x(base_counts.diagonal() + next_counts + prev_counts + self_loops)
        - baseline.diagonal()
    )
    gains = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + col_gains.sum(axis=0)
        - col_gains.diagonal()
        + diagonal_gains
    )
    gains -= 2 * (_x_log_x(class_totals + unit_total) - _x_log_x(class_totals))
    best_class = 1 + int(gains[1:].argmax())
    return best_class if gains[best_class] > gains[current_class] else current_class


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _group_by_unit(
    units: np.ndarray, neighbours: np.ndarray, counts: np.ndarray
) -> Columns:
    order = np.argsort(units, kind="stable")
    offsets = run_offsets(units[order])
    return units[order[offsets[:-1]]], *[
        to_list_array(values[order], np.diff(offsets))
        for values in (neighbours, counts)
    ]


def _split_context_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split context batches to limit memory use, since the arrays derived from a batch are several times its size."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.list_value_length(batch["counts"]).to_numpy(), _NEIGHBOURS_PER_SLICE
        ):
            yield batch[row_slice]


def _flatten_contexts(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(batch["counts"]).to_numpy()
    return (
        batch["neighbours"].flatten().to_numpy(),
        batch["counts"].flatten().to_numpy(),
        lengths,
    )


def _merge_counts(
    batches: Iterator[pa.RecordBatch], unit_count: int
) -> Iterator[Columns]:
    def iter_rows() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            neighbours, counts, lengths = _flatten_contexts(batch)
            for unit, (start, stop) in zip(
                batch["unit"].to_pylist(),
                pairwise(lengths_to_offsets(lengths)),
                strict=True,
            ):
                yield unit, neighbours[start:stop], counts[start:stop]

    def aggregate_by_unit() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for unit, unit_rows in groupby(iter_rows(), key=lambda row: row[0]):
            total = np.zeros(2 * unit_count, np.int64)
            for _, neighbours, counts in unit_rows:
                total[neighbours] += counts
            yield unit, (nonzero := np.flatnonzero(total > 0)), total[nonzero]

    merged_rows = aggregate_by_unit()
    while chunk := list(islice(merged_rows, _UNITS_PER_BATCH)):
        units, neighbours, counts = zip(*chunk, strict=True)
        lengths = list(map(len, counts))
        yield np.array(units), to_list_array(
            np.concatenate(neighbours), lengths
        ), to_list_array(np.concatenate(counts), lengths)


def _merge_and_transpose(
    batches: Iterator[pa.RecordBatch], unit_count: int
) -> Iterator[Columns]:
    """Yield each bigram's total count twice: keyed by its first unit, and keyed by its second."""
    for salted_keys, successors, counts in _merge_counts(batches, unit_count):
        units = salted_keys % unit_count
        yield units, successors, counts
        predecessors = np.repeat(2 * units + 1, pc.list_value_length(counts).to_numpy())
        yield _group_by_unit(
            successors.flatten().to_numpy() >> 1,
            predecessors,
            counts.flatten().to_numpy(),
        )


def _profiles(
    batch: pa.RecordBatch, classes: np.ndarray, class_count: int
) -> tuple[np.ndarray, ...]:
    """Return each unit's successor and predecessor counts by class, and its self-loop count."""
    neighbours, counts, lengths = _flatten_contexts(batch)
    row_indices = lengths_to_segment_ids(lengths)
    cells = (2 * row_indices + (neighbours & 1)) * class_count + classes[
        neighbours >> 1
    ]
    context_counts = np.bincount(cells, counts, 2 * len(lengths) * class_count).reshape(
        -1, 2, class_count
    )
    is_self_loop = neighbours == np.repeat(2 * batch["unit"].to_numpy(), lengths)
    return (
        context_counts[:, 0],
        context_counts[:, 1],
        np.bincount(row_indices[is_self_loop], counts[is_self_loop], len(lengths)),
    )


def _propose_moves(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, bigrams: np.ndarray
) -> Iterator[Columns]:
    for batch in _split_context_batches(batches):
        units = batch["unit"].to_numpy()
        unit_stats = zip(
            classes[units], *_profiles(batch, classes, len(bigrams)), strict=True
        )
        best_classes = np.array(
            [
                (
                    find_best_class(bigrams, current_class, *profile)
                    if current_class
                    else 0
                )
                for current_class, *profile in unit_stats
            ]
        )
        moved = best_classes != classes[units]
        yield units[moved], best_classes[moved]
