"""Tests for substring deduplication, checked against a brute-force count of every sliding window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import substring_dedup
from riskloom.llm.anchors import iter_bucketed_runs, iter_splittable_runs
from riskloom.llm.arrays import HASH_BASE
from riskloom.llm.corpus import select_keyed_texts
from riskloom.llm.queries import repeated_substrings
from riskloom.llm.substring_dedup import (
    find_hot_buckets,
    remove_repeated_substrings,
    deduplicate_corpus,
)
from riskloom.llm.suffix_sort import SuffixComparator, sort_suffixes
from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    random_text,
    sorted_rows,
    with_clashing_columns,
)
from tests.support import get_final_plan, load_rows, table


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for (doc_id, _), data in zip(rows, encoded_texts, strict=True):
        dup_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                dup_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, dup_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(dup_mask),
                [run.span() for run in re.finditer(b"\1+", dup_mask)],
                kept_bytes,
            )
        )
    return sorted_rows(results)


def found(spark, rows: list[tuple], length: int) -> list[tuple]:
    deduped_rows = remove_repeated_substrings(corpus(spark, rows), length).collect()
    return sorted_rows(
        (*row[:3], list(map(tuple, row.spans)), row.kept) for row in deduped_rows
    )


def make_overlapping_docs(seed: int, n_docs: int) -> list[tuple]:
    rng = random.Random(seed)
    passage = random_text(rng, 120)
    spans = [sorted(rng.sample(range(len(passage)), 2)) for _ in range(n_docs)]
    return list(
        enumerate(
            random_text(rng, 40) + passage[start:stop] + random_text(rng, 40)
            for start, stop in spans
        )
    )


@pytest.mark.parametrize("depth", [1, 2, 7, 32, 200])
def test_suffixes_are_sorted_in_byte_order(depth):
    rng = np.random.default_rng(depth)
    data = rng.choice(
        np.array([0, 1, 128, 255], np.uint8), 3000, p=[0.97, 0.01, 0.01, 0.01]
    )
    starts = rng.permutation(len(data) - depth + 1)
    suffixes, equal_to_next = sort_suffixes(data, starts, starts % 3, depth)
    keys = [(start % 3, data[start : start + depth].tobytes()) for start in suffixes]
    assert sorted(suffixes) == sorted(starts) and keys == sorted(keys)
    assert equal_to_next.tolist() == [
        a == b for a, b in zip(keys, keys[1:], strict=False)
    ]


def test_binary_search_finds_longest_common_extension():
    comparator = SuffixComparator(np.frombuffer(b"abcabcabd.......", np.uint8), depth=8)
    assert comparator.common_extension(
        np.array([0, 0, 1, 9]), np.array([3, 1, 7, 10]), 6
    ).tolist() == [5, 0, 1, 6]


def test_detects_hash_collision_and_retries_with_next_base():
    data = np.random.default_rng(0).integers(1, 4, 500).astype(np.uint8)
    args = data, np.arange(480), np.zeros(480, int), 20
    # With hash base 1, any two strings with the same byte sum collide.
    with pytest.raises(RuntimeError, match="collided"):
        sort_suffixes(*args, bases=[1])
    assert (
        sort_suffixes(*args, bases=[1, HASH_BASE])[0].tolist()
        == sort_suffixes(*args)[0].tolist()
    )


@pytest.mark.parametrize("length", [1, 9, 20])
def test_matches_brute_force_on_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aé", k=rng.randint(0, 8 * length))))
        for doc_id in range(60)
    ]
    assert found(spark, rows, length) == brute_force(rows, length)


def test_handles_shared_passages_periodic_texts_and_edge_case_rows(spark):
    rows = [
        *make_overlapping_docs(0, 30),
        (100, "a" * 200),
        (101, "b" * 201),
        (102, "xyz" * 50_000),
        *edge_case_rows(),
    ]
    assert found(spark, rows, 200) == brute_force(rows, 200)


def test_duplicates_require_min_length_and_never_span_documents(spark):
    rng = random.Random(2)
    short, exact, split = (
        random_text(rng, 60)[:199],
        random_text(rng, 60),
        random_text(rng, 60),
    )
    short, exact, split = (
        text.replace("é", "e") for text in (short, exact[:200], split[:300])
    )
    texts = [
        f"<{short}>",
        f"[{short}]",
        f"<{exact}>",
        f"[{exact}]",
        split[:150],
        split[150:],
        split,
    ]
    deduped_df = remove_repeated_substrings(
        table(spark, list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    )
    assert [row.n_removed for row in deduped_df.orderBy("doc_id").collect()] == [
        0,
        0,
        200,
        200,
        0,
        0,
        0,
    ]


@pytest.mark.usefixtures("as_if_large")
def test_splitting_hot_buckets_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_CROWD_SAMPLE", 0.5)
    rows = make_overlapping_docs(3, 300)
    assert len(find_hot_buckets(select_keyed_texts(corpus(spark, rows)), 200)) > 0
    assert found(spark, rows, 200) == brute_force(rows, 200)


def test_splitting_hot_buckets_removes_skew_from_frequent_passage():
    rng = random.Random(4)
    passage = random_text(rng, 60)
    data = np.frombuffer(
        "".join(random_text(rng, 40) + passage for _ in range(500)).encode(), np.uint8
    )
    args = data, np.array([0]), np.array([len(data) - 199]), 200

    def get_max_bucket_size(hot_keys: list[int]) -> int:
        runs = [
            run
            for batch in iter_bucketed_runs(*args, np.sort(hot_keys))
            for run in zip(*batch, strict=True)
        ]
        distinct_runs = {
            (key, data[start : start + count + 199].tobytes())
            for start, count, _, key in runs
        }
        return max(Counter(key for key, _ in distinct_runs).values())

    pairs = {
        pair
        for keys, contents in iter_splittable_runs(*args)
        for pair in zip(keys, contents, strict=True)
    }
    assert get_max_bucket_size([]) > 400
    assert (
        get_max_bucket_size(
            [key for key, size in Counter(key for key, _ in pairs).items() if size > 20]
        )
        <= 20
    )


def test_texts_are_shuffled_once(spark, table_sets):
    plan = get_final_plan(repeated_substrings(spark, table_sets["small"]))
    assert len(re.findall(r"ReusedExchange \[[^]]*text#", plan)) == 1


def test_deduplicate_corpus_preserves_multibyte_characters_and_schema(spark):
    rows = [
        (1, "xé0123456789ü!", 14),
        (2, "yè0123456789ö?", 14),
        (3, "0123456789", 10),
        (4, None, None),
        (5, "", 7),
    ]
    docs = with_clashing_columns(
        table(spark, rows, "doc_id int, text string, n_chars bigint"),
        "kept",
        "n_removed",
    )
    deduped_df = deduplicate_corpus(docs, 10, size_column="n_chars")
    assert deduped_df.dtypes == docs.dtypes
    expected = [(1, "xé!", 3), (2, "yè?", 3), (4, None, None), (5, "", 7)]
    assert sorted_rows(deduped_df) == [(*row, *docs.first()[3:]) for row in expected]


def test_empty_corpus_returns_no_rows(spark):
    assert found(spark, [], 200) == []


def test_query_matches_brute_force_on_sample_documents(spark, table_sets):
    rows = [
        (row["doc_id"], row["text"])
        for row in load_rows(table_sets["small"], "documents")
    ]
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in brute_force(rows, 200)
    ]
    assert sorted_rows(repeated_substrings(spark, table_sets["small"])) == sorted_rows(
        expected
    )
