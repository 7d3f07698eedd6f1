"""Exact substring deduplication of a corpus using a distributed suffix array.

Suffixes are truncated to *windows* of ``length`` bytes and bucketed by content (see ``anchors``). The first pass
shuffles only bucket keys to find candidate windows, which share a bucket with others. The second pass shuffles just
those candidates to their buckets and sorts them (see ``suffix_sort``) so that duplicates are adjacent. Texts are
shuffled once, and that shuffle is used for both the second pass and the removal step.

To avoid hot keys, duplicates within a batch are forwarded only once, and buckets with many distinct runs are split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from riskloom.functions import quoted
from riskloom.llm.anchors import iter_bucketed_runs, iter_splittable_runs
from riskloom.llm.arrays import (
    bytes_and_offsets,
    merge_intervals,
    lengths_to_segment_ids,
    chunk_by_size,
    concat_ranges,
    run_offsets,
    mix64,
)
from riskloom.llm.batches import Columns, make_arrow_udf, map_batches
from riskloom.llm.corpus import ROW_KEY, find_heavy_hitters, row_key
from riskloom.llm.suffix_sort import sort_suffixes
from riskloom.operators.joins import null_safe_join
from riskloom.runtime import materialize

# Hot buckets are detected from a sample. Sampling affects only where windows are sorted, not whether they are sorted.
_CROWD_SAMPLE = 0.01
_CROWD_IN_SAMPLE = 8
_MAX_CROWDED = 2**20
_SUFFIXES_PER_SORT = 2**16

# A run of ``count`` consecutive windows in a document from ``start``. Unresolved runs also have an anchor and content.
_WINDOWS_SCHEMA = "doc_id bigint, text_hash bigint, start int, count int"
_RUNS_SCHEMA = f"{_WINDOWS_SCHEMA}, key bigint, anchor int, content binary"
_RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary, text string"


def remove_repeated_substrings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    All occurrences are removed, within and across documents, including overlapping ones. Substrings never span
    documents and are matched against the original input, not the cleaned text. Every input row is returned with
    ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as half-open byte ranges, and the ``kept`` bytes.
    ``text`` is replaced with the kept bytes, minus any partial characters left at span boundaries.

    - Null texts have zero bytes and stay null. Texts shorter than ``length`` are unchanged, even if duplicated.
    - Long texts are scanned in full, block by block.
    - Every row is a document, even if its id is null or duplicated, so duplicate rows are treated as repeated text.
    - An empty corpus returns no rows. Input columns with result column names are overwritten; others pass through.
    """
    if not 1 <= length <= 2**16:
        raise ValueError("length must be from 1 to 65536")
    # Sort deterministically so that a retried task builds the same batches and forwards the same runs.
    texts_df = docs.select(
        *row_key(), coalesce("text", lit("")).alias("text")
    ).sortWithinPartitions(*ROW_KEY)
    bucket_kwargs = {
        "length": length,
        "crowded": docs.sparkSession.sparkContext.broadcast(
            find_hot_buckets(texts_df, length)
        ),
    }

    keys_df = map_batches(
        texts_df,
        partial(_bucket_keys, **bucket_kwargs),
        f"{_WINDOWS_SCHEMA}, key bigint, has_company boolean",
    )
    shares_bucket = col("has_company") | (
        count("*").over(Window.partitionBy("key")) > 1
    )
    candidates_df = keys_df.withColumn("in_company", shares_bucket).filter("in_company")

    reserved_cols = {"doc_id", "text", "n_bytes", "n_removed", "spans", "kept"}
    extra_aliases = {
        name: f"extra_{i}"
        for i, name in enumerate(docs.columns)
        if name.lower() not in reserved_cols
    }
    keyed_df = docs.select(
        *row_key(),
        "text",
        *[col(quoted(name)).alias(alias) for name, alias in extra_aliases.items()],
    )
    runs_df = map_batches(
        _attach_windows(keyed_df, candidates_df),
        partial(_extract_candidate_runs, **bucket_kwargs),
        _RUNS_SCHEMA,
    )
    bucketed_df = runs_df.repartition("key").sortWithinPartitions("key")
    duplicates_df = map_batches(
        bucketed_df, partial(_find_repeated_windows, length=length), _WINDOWS_SCHEMA
    )

    def remove_duplicates(texts: pa.Array, windows: pa.Array) -> pa.Array:
        return _remove_windows(texts, windows, length)

    result_df = _attach_windows(keyed_df, duplicates_df).withColumn(
        "cut", make_arrow_udf(remove_duplicates, _RESULT_SCHEMA)("text", "windows")
    )
    doc_id = col("doc_id").cast(docs.schema["doc_id"].dataType)
    return result_df.select(
        doc_id,
        "cut.*",
        *[col(alias).alias(name) for name, alias in extra_aliases.items()],
    )


def deduplicate_corpus(
    docs: DataFrame, length: int = 200, size_column: str | None = None
) -> DataFrame:
    """Apply ``remove_repeated_substrings``, keeping the input columns and dropping rows whose text is fully removed.

    For rows whose text changes, ``size_column`` is updated to the new character count.
    """
    aliases = [
        name if name in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    cleaned_df = remove_repeated_substrings(docs.toDF(*aliases), length).filter(
        "n_removed = 0 OR n_removed < n_bytes"
    )
    if size_column:
        size_alias = aliases[docs.columns.index(size_column)]
        char_count = F.length("text").cast(docs.schema[size_column].dataType)
        cleaned_df = cleaned_df.withColumn(
            size_alias,
            when(col("n_removed") > 0, char_count).otherwise(col(size_alias)),
        )
    return cleaned_df.select(*aliases).toDF(*docs.columns)


def find_hot_buckets(texts_df: DataFrame, length: int) -> np.ndarray:
    """Return the sorted keys of buckets estimated to contain roughly 1,000 or more distinct runs."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            data, offsets = bytes_and_offsets(batch["text"])
            yield from iter_splittable_runs(
                data, offsets[:-1], _window_counts(offsets, length), length
            )

    sampled_df = map_batches(
        texts_df.sample(_CROWD_SAMPLE, seed=0),
        extract_runs,
        "key bigint, content bigint",
    )
    sizes_df = (
        sampled_df.groupBy("key")
        .agg(count_distinct("content").alias("n"))
        .filter(col("n") >= _CROWD_IN_SAMPLE)
    )
    return np.sort(
        find_heavy_hitters(materialize(sizes_df), _MAX_CROWDED)
        .toArrow()["key"]
        .to_numpy()
    )


def _attach_windows(df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Join each row to its ``windows`` array, or null if it has none. The array size is bounded by the text length."""
    grouped_df = windows_df.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "count")).alias("windows")
    )
    return null_safe_join(df, grouped_df.hint("merge"), ROW_KEY)


def _window_counts(offsets: np.ndarray, length: int) -> np.ndarray:
    return np.maximum(np.diff(offsets) - length + 1, 0)


def _placed(
    batch: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> list:
    """Convert byte positions in a batch to ``_WINDOWS_SCHEMA`` columns. ``offsets`` gives the start of each row."""
    rows = np.searchsorted(offsets, starts, side="right") - 1
    base_offsets = (
        batch["start"].to_numpy()[rows] if "start" in batch.column_names else 0
    )
    return [
        batch["doc_id"].take(rows),
        batch["text_hash"].take(rows),
        base_offsets + starts - offsets[rows],
        counts,
    ]


def _merge_window_ranges(
    offsets: np.ndarray, starts: np.ndarray, counts: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent window ranges within each row."""
    row_prefix = np.searchsorted(offsets, starts, side="right") << 32
    merged_starts, merged_stops = merge_intervals(
        row_prefix + starts, row_prefix + starts + counts
    )
    return merged_starts & (2**32 - 1), merged_stops - merged_starts


def _salt_keys(window_cols: list, starts: np.ndarray) -> np.ndarray:
    """Generate salted keys to spread rows across all tasks when they do not need a specific bucket."""
    return mix64(window_cols[1].to_numpy() ^ starts).view(np.int64)


def _bucket_keys(
    batches: Iterator[pa.RecordBatch], length: int, crowded: Broadcast
) -> Iterator[Columns]:
    """Yield one run per bucket in each batch and, separately, the windows that share a bucket within the batch."""
    for batch in batches:
        data, offsets = bytes_and_offsets(batch["text"])
        for runs in iter_bucketed_runs(
            data, offsets[:-1], _window_counts(offsets, length), length, crowded.value
        ):
            _, first_indices, bucket_ids, sizes = np.unique(
                runs.key, return_index=True, return_inverse=True, return_counts=True
            )
            first_runs = runs.take(np.sort(first_indices))
            candidate_runs = runs.take(sizes[bucket_ids] > 1)
            yield *_placed(
                batch, offsets, first_runs.start, first_runs.count
            ), first_runs.key, np.full(len(first_indices), False)
            starts, counts = _merge_window_ranges(
                offsets, candidate_runs.start, candidate_runs.count
            )
            window_cols = _placed(batch, offsets, starts, counts)
            yield *window_cols, _salt_keys(window_cols, starts), np.full(
                len(starts), True
            )


def _extract_candidate_runs(
    batches: Iterator[pa.RecordBatch], length: int, crowded: Broadcast
) -> Iterator[Columns]:
    """Yield each distinct candidate run with its content, and identical runs as known duplicates with null content."""
    for batch in (
        raw_batch.filter(raw_batch["windows"].is_valid()) for raw_batch in batches
    ):
        data, offsets = bytes_and_offsets(batch["text"])
        starts, counts = (
            field.to_numpy() for field in batch["windows"].flatten().flatten()
        )
        starts = starts + np.repeat(
            offsets[:-1], pc.list_value_length(batch["windows"]).to_numpy()
        )
        for runs in iter_bucketed_runs(
            data, *_merge_window_ranges(offsets, starts, counts), length, crowded.value
        ):
            bounds = zip(
                runs.start.tolist(),
                (runs.start + runs.count + length - 1).tolist(),
                strict=True,
            )
            contents = pa.array([data[start:stop].tobytes() for start, stop in bounds])
            first_indices, is_duplicate = _copies(contents)
            distinct_runs = runs.take(first_indices)
            window_cols = _placed(
                batch, offsets, distinct_runs.start, distinct_runs.count
            )
            yield *window_cols, distinct_runs.key, distinct_runs.anchor - distinct_runs.start, contents.take(
                first_indices
            )
            duplicate_ranges = _merge_window_ranges(
                offsets, runs.start[is_duplicate], runs.count[is_duplicate]
            )
            window_cols = _placed(batch, offsets, *duplicate_ranges)
            nulls = pa.nulls(len(duplicate_ranges[0]))
            yield *window_cols, _salt_keys(
                window_cols, duplicate_ranges[0]
            ), nulls, nulls


def _copies(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value, and a mask of the values that occur more than once."""
    codes = pc.dictionary_encode(contents).indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    return first_indices, counts[codes] > 1


def _find_repeated_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    """Find duplicate windows in runs sorted by bucket key. Only distinct runs are buffered in memory."""
    pending_runs = []
    for batch in batches:
        is_resolved = batch["content"].is_null()
        yield batch.filter(is_resolved).columns[:4]
        runs = pa.concat_batches([*pending_runs, batch.filter(pc.invert(is_resolved))])
        first_indices, is_duplicate = _copies(runs["content"])
        yield runs.filter(is_duplicate).columns[:4]
        runs = runs.take(first_indices)
        last_bucket_start = np.searchsorted(
            runs["key"].to_numpy(), batch["key"][-1].as_py()
        )
        yield from _sort_buckets(runs[:last_bucket_start], length)
        pending_runs = [runs[last_bucket_start:]]
    for runs in pending_runs:
        yield from _sort_buckets(runs, length)


def _sort_buckets(runs: pa.RecordBatch, length: int) -> Iterator[Columns]:
    """Build a suffix array for each bucket and yield the windows that equal an adjacent entry.

    Equal windows have the same anchor offset, so each bucket is subdivided by that offset. For the same reason,
    windows within one run are all distinct, so buckets with a single run are skipped.
    """
    bucket_sizes = np.diff(run_offsets(runs["key"].to_numpy()))
    runs = runs.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
    bucket_offsets = run_offsets(runs["key"].to_numpy())
    for bucket_range in chunk_by_size(
        np.add.reduceat(runs["count"].to_numpy(), bucket_offsets[:-1]),
        _SUFFIXES_PER_SORT,
    ):
        chunk = runs[
            bucket_offsets[bucket_range.start] : bucket_offsets[bucket_range.stop]
        ]
        data, offsets = bytes_and_offsets(chunk["content"])
        counts = chunk["count"].to_numpy()
        starts = concat_ranges(offsets[:-1], counts)
        anchor_offsets = (
            np.repeat(offsets[:-1] + chunk["anchor"].to_numpy(), counts) - starts
        )
        buckets = (
            np.repeat(
                lengths_to_segment_ids(
                    np.diff(bucket_offsets[bucket_range.start : bucket_range.stop + 1])
                ),
                counts,
            )
            * length
            + anchor_offsets
        )
        suffixes, equal_to_next = sort_suffixes(data, starts, buckets, length)
        duplicate_starts = np.concatenate(
            [suffixes[:-1][equal_to_next], suffixes[1:][equal_to_next]]
        )
        yield _placed(
            chunk, offsets, *_merge_window_ranges(offsets, np.sort(duplicate_starts), 1)
        )


def _remove_windows(texts: pa.Array, windows: pa.Array, length: int) -> pa.Array:
    """Remove the given duplicate windows and return one ``_RESULT_SCHEMA`` struct per text."""
    contents = texts.fill_null("").cast(pa.binary())
    has_duplicates = windows.is_valid()
    spans = [[] for _ in range(len(texts))]
    kept_bytes = []
    cleaned_texts = []
    for row in pc.indices_nonzero(has_duplicates).to_pylist():
        run_starts, counts = (
            field.to_numpy() for field in windows[row].values.flatten()
        )
        starts, stops = (
            bounds.tolist()
            for bounds in merge_intervals(run_starts, run_starts + counts + length - 1)
        )
        content = contents[row].as_py()
        segments = [
            content[start:stop]
            for start, stop in zip([0, *stops], [*starts, len(content)], strict=True)
        ]
        spans[row] = list(zip(starts, stops, strict=True))
        kept_bytes.append(b"".join(segments))
        cleaned_texts.append(
            "".join(segment.decode(errors="ignore") for segment in segments)
        )
    cleaned_contents = pc.replace_with_mask(
        contents, has_duplicates, pa.array(kept_bytes, contents.type)
    )
    byte_counts = pc.binary_length(contents).cast(pa.int64())
    fields = {
        "n_bytes": byte_counts,
        "n_removed": pc.subtract(byte_counts, pc.binary_length(cleaned_contents)),
        "spans": pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
        ),
        "kept": cleaned_contents,
        "text": pc.replace_with_mask(
            texts, has_duplicates, pa.array(cleaned_texts, texts.type)
        ),
    }
    return pa.record_batch(fields).to_struct_array()
