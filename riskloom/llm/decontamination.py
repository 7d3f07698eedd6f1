"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Items and documents are normalized to templates (see ``templates``), and their token windows are joined by hash.
Matching windows with the same offset between item and document form an *occurrence*. An occurrence is valid if its
slots are consistent: each item value always maps to the same replacement, and distinct names map to distinct names.

Texts are never shuffled. A size-bounded Bloom filter drops nearly all document windows on the map side, and the
benchmark can be any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    lower,
    min_by,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.llm import templates
from riskloom.llm.arrays import to_list_array, concat_ranges
from riskloom.llm.batches import Columns, broadcast, map_batches, split_batches
from riskloom.llm.bloom import MAX_FILTER_BITS, build_bitset
from riskloom.llm.characters import SMALL, character_tables
from riskloom.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    sanitized_text,
    row_key,
    exclude_rows,
)
from riskloom.llm.templates import (
    Lexicon,
    WindowHasher,
    may_contain,
    build_template_sequences,
    hash_tokens,
    tokenize,
)
from riskloom.operators.frames import literal_rows
from riskloom.operators.joins import fits_broadcast, null_safe_join
from riskloom.runtime import materialize

_FILTER_BITS_PER_KEY = 256
_WINDOW_SCHEMA = "window bigint, place int, values array<bigint>"
# ``span`` is the half-open range of item tokens covered by the window.
_ITEM_WINDOW_SCHEMA = f"{_WINDOW_SCHEMA}, types array<tinyint>, span struct<start: bigint, stop: bigint>, item_tokens int"

_SLOTS_SQL = f"filter(arrays_zip(types, item_values, values), slot -> slot.types != {templates.LITERAL})"
_NAME_SLOTS_SQL = f"filter(slots, slot -> slot.types = {templates.NAME})"
_CONFLICT_COUNT_SQL = f"""size(slots) - size(array_distinct(slots.item_values))
    + size({_NAME_SLOTS_SQL}) - size(array_distinct({_NAME_SLOTS_SQL}.values))"""


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching documents against benchmark items.

    A document is contaminated if it matches at least ``enough_tokens`` of an item's tokens, or a fraction of at least
    ``enough_share``. Matching uses sliding windows of ``window`` tokens. Shorter items form a single window, and items
    with fewer than ``shortest_item`` tokens are ignored. An occurrence with more than ``max_conflicts`` inconsistent
    slots keeps only its verbatim windows.
    """

    window: int = 8
    shortest_item: int = 5
    enough_tokens: int = 13
    enough_share: float = 0.8
    max_conflicts: int = 0


def match_items(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document key and ``item_id`` that share a window.

    ``matched_tokens`` and ``coverage`` are the number and fraction of item tokens matched. ``reparameterised`` flags a
    changed slot value, and ``contaminated`` flags a match that meets the thresholds. Matching ignores case,
    punctuation and whitespace, and a name or number may be replaced by one with a different word count.
    """
    items = benchmark.select("item_id", sanitized_text())
    lexicon = broadcast(docs.sparkSession, _build_lexicon(items))
    # Names cannot be detected in an all-lowercase or all-uppercase copy, so also index each item in lowercase.
    variants = items.withColumn(
        "text", explode(array("text", lower("text")))
    ).distinct()
    item_id_ddl = f"item_id {items.schema['item_id'].dataType.simpleString()}"
    item_windows = map_batches(
        variants.withColumn("form", xxhash64("text")),
        partial(_extract_item_windows, lexicon=lexicon, rules=rules),
        f"{_ITEM_WINDOW_SCHEMA}, {item_id_ddl}, form bigint",
    )
    item_windows = materialize(item_windows).withColumnsRenamed(
        {"place": "item_place", "values": "item_values"}
    )

    widths = item_windows.select(collect_set(size("types"))).first()[0]
    bloom_filter = broadcast(
        docs.sparkSession,
        _build_key_filter(item_windows.select(col("window").alias("key"))),
    )
    extract_windows = partial(
        _extract_document_windows, lexicon=lexicon, sought=bloom_filter, widths=widths
    )
    doc_windows = map_batches(
        select_keyed_texts(docs),
        extract_windows,
        f"{_WINDOW_SCHEMA}, doc_id bigint, text_hash bigint",
    )
    # Above the broadcast limit, adaptive query execution splits partitions skewed by windows common to many documents.
    join_hint = "broadcast" if fits_broadcast(item_windows) else "merge"
    return _score_matches(
        doc_windows.join(item_windows.hint(join_hint), "window"), rules
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per input row with a ``contaminated`` flag, the contaminating item count and the best match.

    - Null, empty and unmatched texts are clean, with a null ``item_id`` and counts of 0. Long texts are not truncated.
    - Items with null text are ignored, and duplicate items count once. Ties are broken by the lowest ``item_id``.
    - Each row is evaluated on its own text, even if its id is null or duplicated.
    - An empty corpus returns no rows, and an empty benchmark leaves all rows clean. Other columns are ignored.
    """
    sort_key = struct(
        ~col("contaminated"),
        -col("matched_tokens"),
        -col("coverage"),
        "reparameterised",
        "item_id",
    )
    best_match = min_by(
        struct("item_id", "matched_tokens", "coverage", "reparameterised"), sort_key
    ).alias("best")
    doc_matches = (
        match_items(docs, benchmark, rules)
        .groupBy(*ROW_KEY)
        .agg(count_if("contaminated").alias("n_items"), best_match)
    )
    return null_safe_join(
        docs.select(*row_key()), doc_matches.hint("merge"), ROW_KEY
    ).select(
        "doc_id",
        (zeroifnull("n_items") > 0).alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull("best.matched_tokens").alias("matched_tokens"),
        zeroifnull("best.coverage").alias("coverage"),
        coalesce("best.reparameterised", lit(False)).alias("reparameterised"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, and return the rest unchanged."""
    return exclude_rows(
        docs, match_items(docs, benchmark, rules).filter("contaminated")
    )


def _score_matches(window_matches: DataFrame, rules: MatchRules) -> DataFrame:
    """Check each occurrence for slot conflicts, and count the item tokens covered per document and item."""
    group_keys = [*ROW_KEY, "item_id", "item_tokens"]
    verbatim_span = when(col("values") == col("item_values"), col("span"))
    occurrences = window_matches.groupBy(
        *group_keys, "form", col("place") - col("item_place")
    ).agg(
        collect_set("span").alias("spans"),
        collect_set(verbatim_span).alias("verbatim"),
        expr(f"array_distinct(flatten(collect_set({_SLOTS_SQL}))) AS slots"),
    )
    valid_spans = when(
        expr(_CONFLICT_COUNT_SQL) <= rules.max_conflicts, col("spans")
    ).otherwise(col("verbatim"))
    merged = (
        occurrences.withColumn("spans", valid_spans)
        .groupBy(*group_keys)
        .agg(
            *[
                array_distinct(flatten(collect_set(name))).alias(name)
                for name in ("spans", "verbatim")
            ]
        )
    )
    coverage = col("matched_tokens") / col("item_tokens")
    return (
        merged.filter(size("spans") > 0)
        .withColumn("matched_tokens", _count_covered_tokens("spans"))
        .select(
            *ROW_KEY,
            "item_id",
            "matched_tokens",
            coverage.alias("coverage"),
            (col("matched_tokens") > _count_covered_tokens("verbatim")).alias(
                "reparameterised"
            ),
            (
                (col("matched_tokens") >= rules.enough_tokens)
                | (coverage >= rules.enough_share)
            ).alias("contaminated"),
        )
    )


def _count_covered_tokens(spans_col: str) -> Column:
    return size(
        array_distinct(
            flatten(
                transform(spans_col, lambda span: sequence(span.start, span.stop - 1))
            )
        )
    )


def _build_lexicon(items: DataFrame) -> Lexicon:
    """Build the lexicon used to classify tokens.

    A capitalised word is a name unless it is a common sentence opener or also appears in lowercase in the benchmark.
    """
    tables = character_tables()

    def extract_lowercase_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            tokens = tokenize(batch["text"], tables)
            yield [np.unique(tokens.values[tokens.first == SMALL]).view(np.int64)]

    texts = items.select("text").union(
        literal_rows(items.sparkSession, [[templates.OPENING_WORDS]], "text string")
    )
    number_hashes, unit_hashes = (
        hash_tokens(words, tables)
        for words in (templates.NUMBER_WORDS, templates.UNIT_WORDS)
    )
    return Lexicon(
        tables,
        number_hashes,
        unit_hashes,
        _build_key_filter(map_batches(texts, extract_lowercase_words, "key bigint")),
    )


def _build_key_filter(keys: DataFrame) -> np.ndarray:
    """Build the Bloom filter probed by ``templates.may_contain``.

    Once the filter reaches its maximum size, additional keys only raise the false positive rate.
    """
    num_bits = min(
        1 << (_FILTER_BITS_PER_KEY * (keys.count() + 1)).bit_length(), MAX_FILTER_BITS
    )
    hash_halves = [col("key"), shiftrightunsigned("key", 32)]
    return np.array(
        build_bitset(
            keys,
            [half.bitwiseAND(num_bits - 1) for half in hash_halves],
            num_bits // 64,
        ),
        np.int64,
    )


def _listed(values: np.ndarray, starts: np.ndarray, width: int) -> pa.Array:
    widths = np.full(len(starts), width)
    return to_list_array(values[concat_ranges(starts, widths)], widths)


def _extract_item_windows(
    batches: Iterator[pa.RecordBatch], lexicon: Broadcast, rules: MatchRules
) -> Iterator[Columns]:
    for batch in split_batches(batches):
        for sequence_index, (values, types, token_bounds, offsets) in enumerate(
            build_template_sequences(batch["text"], lexicon.value)
        ):
            hasher, sizes, token_offsets = (
                WindowHasher(values, types),
                np.diff(offsets),
                token_bounds[offsets],
            )
            variant_ids = batch["form"].to_numpy() ^ sequence_index
            for width in range(
                min(rules.shortest_item, rules.window), rules.window + 1
            ):
                item_indices = np.flatnonzero(np.minimum(sizes, rules.window) == width)
                window_counts = sizes[item_indices] - width + 1
                starts, row_indices = concat_ranges(
                    offsets[item_indices], window_counts
                ), np.repeat(item_indices, window_counts)
                window_cols = [
                    _listed(column, starts, width)
                    for column in (values.view(np.int64), types)
                ]
                span_bounds = [
                    token_bounds[positions] - token_offsets[row_indices]
                    for positions in (starts, starts + width)
                ]
                span = pa.StructArray.from_arrays(span_bounds, ["start", "stop"])
                item_cols = [
                    np.diff(token_offsets)[row_indices],
                    batch["item_id"].take(row_indices),
                    variant_ids[row_indices],
                ]
                yield hasher.sliding(width)[starts].view(np.int64), starts - offsets[
                    row_indices
                ], *window_cols, span, *item_cols


def _extract_document_windows(
    batches: Iterator[pa.RecordBatch],
    lexicon: Broadcast,
    sought: Broadcast,
    widths: list[int],
) -> Iterator[Columns]:
    for batch in split_batches(batches):
        for values, types, _, offsets in build_template_sequences(
            batch["text"], lexicon.value
        ):
            hasher = WindowHasher(values, types)
            for width in widths:
                hashes = hasher.sliding(width)
                starts = np.flatnonzero(may_contain(sought.value, hashes))
                row_indices = np.searchsorted(offsets, starts, side="right") - 1
                in_bounds = starts + width <= offsets[row_indices + 1]
                starts = starts[in_bounds]
                row_indices = row_indices[in_bounds]
                window_values = _listed(values.view(np.int64), starts, width)
                key_cols = batch.select(ROW_KEY).take(row_indices).columns
                yield hashes[starts].view(np.int64), starts - offsets[
                    row_indices
                ], window_values, *key_cols
