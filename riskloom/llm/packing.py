"""Pack tokenised documents into fixed-length sequences, preserving document order.

Token ids are concatenated into one stream, which is split into windows. Dynamic programming selects the cut points
that minimise padding plus penalties: none at a document boundary, a small one at a sentence boundary, and a larger
one inside a long sentence. Documents are range-partitioned by ``doc_id`` and the partitions are packed in parallel.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskloom.functions.binning import search_sorted_cuts
from riskloom.llm.arrays import concat_ranges
from riskloom.llm.batches import Columns, map_batches, split_batches
from riskloom.llm.corpus import sanitized_text
from riskloom.llm.tokenizer import BytePairEncoder

# Partition boundaries are quantiles of a sample of document ids. These two constants bound the sample size.
_MAX_RANGES, _SAMPLE_PER_RANGE = 2**16, 32
# Bytes of text packed per chunk. Of a chunk's thousand or more sequences, only the last may be mostly padding.
_CHUNK_BYTES = 2**22
_SENTENCE_END_PATTERN = re.compile(r"""[.!?]["')\]]*\Z""".encode())
_UNSPACED_SENTENCE_END_PATTERN = re.compile("(\n|。|！|？)\\Z".encode())
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class PackingRules:
    """Packing settings: sequences hold ``capacity`` tokens, and each document ends with ``end_id``.

    Penalties are measured in padding tokens. A sentence may be split every ``long_sentence`` tokens.
    """

    capacity: int = 1024
    end_id: int = 0
    between_sentences: int = 16
    inside_sentence: int = 64
    long_sentence: int = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    rules: PackingRules = PackingRules(),
    docs_per_range: int = 4096,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece of a document in a sequence.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is placed at
    ``offset`` in its sequence. ``ids`` holds the token ids as little-endian 32-bit integers. Sorting by
    ``sequence_id`` (increasing but not consecutive) and ``offset`` yields all documents in ``doc_id`` order. The
    output is deterministic. ``tokenizer_file`` is read on the driver and broadcast to the executors.

    - A null or empty text produces only the end token. A long text spans as many sequences as it needs.
    - Every row is packed. Rows with duplicate ids are adjacent and ordered by text. Rows with a null id have no
      defined position and are hash-partitioned by text.
    - Ties in cost are broken in favour of later cuts.
    - An empty corpus returns no rows. Other columns are ignored, regardless of their names.
    """
    if min(rules.capacity, rules.long_sentence, docs_per_range) < 1:
        raise ValueError("capacity, long_sentence and docs_per_range must be positive")
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    num_partitions = min(max(1, round(texts.count() / docs_per_range)), _MAX_RANGES)
    with_range = texts.withColumn("range", _range_partition_id(texts, num_partitions))
    sorted_texts = with_range.repartitionById(
        num_partitions, "range"
    ).sortWithinPartitions("doc_id", "text")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return map_batches(
        sorted_texts,
        partial(_pack_range, definition=tokenizer_bc, rules=rules),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with its unpadded ``length`` and padded ``ids``."""
    parts = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(concatenated, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), padded.alias("ids")
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Select the cut positions that minimise padding plus penalties, always including the first and last.

    A window from ``a`` to ``b`` costs ``capacity - b + a`` plus the penalty of ``b``. The best predecessor of ``b``
    is therefore the cut within ``capacity`` with the lowest cumulative cost plus position, and a monotonic queue
    tracks this sliding-window minimum. ``positions`` must be ascending, with gaps of at most ``capacity``.
    """
    predecessors = [0]
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - capacity:
            queue.popleft()
        best_cost, _, best_index = queue[0]
        predecessors.append(best_index)
        cost = best_cost + capacity + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _range_partition_id(texts: DataFrame, num_partitions: int) -> Column:
    """Assign rows to ``doc_id`` range partitions of roughly equal size. Hash sampling keeps this deterministic."""
    hashed = texts.select("doc_id").dropna().withColumn("draw", xxhash64("doc_id"))
    sample = np.sort(
        hashed.orderBy("draw")
        .limit(_SAMPLE_PER_RANGE * num_partitions)
        .toArrow()["doc_id"]
        .to_numpy()
    )
    partition_id = search_sorted_cuts(
        "doc_id", sample[_SAMPLE_PER_RANGE::_SAMPLE_PER_RANGE].tolist(), "bigint"
    )
    return when(col("doc_id").isNotNull(), partition_id).otherwise(
        pmod(F.hash("text"), lit(num_partitions))
    )


def _pack_range(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, rules: PackingRules
) -> Iterator[Columns]:
    encoder = BytePairEncoder(definition.value)
    detector = _SentenceBoundaryDetector(encoder)
    sequence_count = 0
    for batch in split_batches(batches, _CHUNK_BYTES):
        ids, bounds = encoder.encode(batch["text"])
        ids, bounds = np.insert(ids, bounds[1:], rules.end_id).astype(
            "<u4"
        ), bounds + np.arange(len(bounds))
        cuts = np.array(
            find_optimal_cuts(
                *_find_candidate_cuts(bounds, detector.ends(ids), rules), rules.capacity
            )
        )
        edges = np.union1d(bounds, cuts)
        starts = edges[:-1]
        doc_idx, seq_idx = (
            np.searchsorted(offsets, starts, side="right") - 1
            for offsets in (bounds, cuts)
        )
        seq_ids = (batch["range"][0].as_py() << 32) + sequence_count + seq_idx
        id_bytes = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *map(pa.py_buffer, (4 * edges, ids))]
        )
        metadata = [
            starts - bounds[doc_idx],
            np.diff(edges),
            np.diff(bounds)[doc_idx],
            seq_ids,
            starts - cuts[seq_idx],
        ]
        yield batch["doc_id"].take(doc_idx), *metadata, id_bytes
        sequence_count += len(cuts) - 1


def _find_candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, rules: PackingRules
) -> tuple[list, list]:
    """Return the candidate cut positions in the token stream and their penalties."""
    bounds = np.sort(np.concatenate([doc_bounds, sentence_ends]), kind="stable")
    stride = min(rules.long_sentence, rules.capacity)
    n_cuts = np.maximum(np.diff(bounds) - 1, 0) // stride
    penalties = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalties[
        np.repeat(bounds[:-1], n_cuts)
        + stride * concat_ranges(np.ones_like(n_cuts), n_cuts)
    ] = rules.inside_sentence
    penalties[sentence_ends] = rules.between_sentences
    penalties[doc_bounds] = 0
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


class _SentenceBoundaryDetector:
    """Detects sentence boundaries using only token ids."""

    def __init__(self, encoder: BytePairEncoder):
        tokens = [
            encoder.token_bytes.get(token_id, b"") for token_id in range(encoder.size)
        ]
        self._may_end = np.array(
            [bool(_SENTENCE_END_PATTERN.search(token)) for token in tokens]
        )
        self._must_end = np.array(
            [bool(_UNSPACED_SENTENCE_END_PATTERN.search(token)) for token in tokens]
        )
        self._spaced = np.array([token[:1].isspace() for token in tokens])

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return 1 + np.flatnonzero(
            self._must_end[ids[:-1]] | (self._may_end[ids[:-1]] & self._spaced[ids[1:]])
        )
