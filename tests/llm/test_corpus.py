"""Tests for the helpers shared by all operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.arrays import PrefixHashes, merge_intervals
from riskloom.llm.batches import apply_text_udf, align_batches_to_groups
from riskloom.llm.corpus import with_struct_fields
from riskloom.llm.substring_dedup import remove_repeated_substrings
from riskloom.llm.words import split_words
from tests.llm.corpora import words_of
from tests.support import get_final_plan


@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\0aZÉ"), min_size=2))
def test_splits_words_on_ascii_whitespace_only(texts):
    words, counts = split_words(pa.array(texts)[1:])
    assert counts.tolist() == [len(words_of(text)) for text in texts[1:]]
    assert words.to_pylist() == words_of(" ".join(texts[1:]))


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_intervals_preserve_coverage_without_overlap_or_adjacency(intervals):
    input_starts, lengths = np.array(intervals, int).reshape(-1, 2).T
    starts, stops = merge_intervals(input_starts, input_starts + lengths)
    assert set().union(*map(range, starts, stops)) == set().union(
        *map(range, input_starts, input_starts + lengths)
    )
    assert (starts[1:] > stops[:-1]).all()


def test_rolling_hash_is_position_independent():
    hashes = PrefixHashes(np.frombuffer(b"abcab_cab", np.uint8)).sliding(3).tolist()
    assert [hashes.index(value) for value in hashes] == [0, 1, 2, 3, 4, 5, 2]


def test_groups_are_not_split_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3], [3, 4])
    ]
    assert [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, ["key"])
    ] == [[1, 1, 1], [2, 2, 3, 3], [4]]


def test_text_udf_runs_once_and_receives_only_valid_utf8(spark):
    # The text deliberately contains invalid UTF-8.
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "string(X'61FF6263') || id AS text"
    )
    uppercased = with_struct_fields(
        docs, apply_text_udf(lambda texts: [pc.utf8_upper(texts)], "loud string")
    ).filter("loud > ''")
    assert [row.loud for row in uppercased.collect()] == ["A�BC0", "A�BC1"]
    assert get_final_plan(uppercased).count("ArrowEvalPython") == 1
    assert sorted(
        remove_repeated_substrings(docs, 4)["n_removed", "text"].collect()
    ) == [(4, "0"), (4, "1")]
