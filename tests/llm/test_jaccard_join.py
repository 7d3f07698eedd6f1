"""Tests for the Jaccard join and connected components, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from riskloom.llm import candidates, overlaps
from riskloom.llm.batches import broadcast
from riskloom.llm.candidates import SizeClass, choose_size_boundary
from riskloom.llm.components import connected_components
from riskloom.llm.jaccard_join import JaccardJoin
from riskloom.llm.overlaps import find_links, lay_out_tiles, count_overlaps
from riskloom.llm.queries import near_duplicate_components
from riskloom.llm.shingles import fit_shingle_order
from riskloom.llm.sketches import difference_lower_bounds, sketch_sets
from tests.llm.corpora import (
    corpus,
    random_words,
    edge_case_rows,
    sorted_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import max_exchange_rows, load_rows, table


def shingles(text: str | None, width: int) -> set[tuple]:
    words = words_of(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(
    rows: list[tuple], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    sets = [shingles(text, width) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return sorted_rows(
        zip(
            [doc_id for doc_id, _ in rows],
            map(len, sets),
            component_ids,
            link_counts,
            strict=True,
        )
    )


def make_near_duplicates(seed: int, lengths: list[int], group_size: int) -> list[tuple]:
    """Generate a base text and variants for each length, each variant one edit away from an earlier text."""
    rng, texts = random.Random(seed), []
    for length in lengths:
        variants = [random_words(rng, length)]
        while len(variants) < group_size:
            parent = rng.choice(variants)
            pos = rng.randint(0, len(parent))
            variants.append(
                parent[:pos]
                + random_words(rng, rng.randint(0, 2))
                + parent[pos + rng.randint(0, 2) :]
            )
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(100, 10**6), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("boundary", "scanned_list"), [(None, 32), (1, 6), (40, 1), (500, 32)]
)
def test_matches_brute_force_across_boundaries_and_list_lengths(
    spark, monkeypatch, boundary, scanned_list
):
    monkeypatch.setattr(candidates, "SCANNED_LIST", scanned_list)
    rows = (
        make_near_duplicates(0, [1, 4, 5, 6, 9, 14, 25, 38, 44, 50, 90, 300], 12)
        + edge_case_rows()
    )
    components_df = JaccardJoin(
        with_clashing_columns(corpus(spark, rows)), boundary=boundary
    ).components()
    assert sorted_rows(components_df.drop("text_hash")) == brute_force(rows)


def test_custom_shingle_width_and_threshold(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(1, 9))))
        for doc_id in range(150)
    ]
    components_df = JaccardJoin(
        corpus(spark, rows), width=1, threshold_pct=45, boundary=6
    ).components()
    assert sorted_rows(components_df.drop("text_hash")) == brute_force(rows, 1, 45)


@pytest.mark.usefixtures("as_if_large")
def test_tiling_large_groups_does_not_drop_or_duplicate_links(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "BLOCK_SETS", 16)
    rows = make_near_duplicates(2, [70, 160], 120)
    rows += [(-i, rows[5][1]) for i in range(100)]
    join = JaccardJoin(corpus(spark, rows))
    expected = brute_force(rows)
    assert sorted_rows(join.components().drop("text_hash")) == expected
    assert sorted_rows(
        join.components(count_links=False).drop("text_hash")
    ) == sorted_rows(row[:3] for row in expected)


@pytest.fixture
def open_counts(monkeypatch) -> list[int]:
    """Record, for each `lay_out_tiles` call, how many members must be compared with their entire group."""
    counts = []

    def spy_lay_out_tiles(members):
        counts.append(members.filter("NOT settled").count())
        return lay_out_tiles(members)

    monkeypatch.setattr(overlaps, "lay_out_tiles", spy_lay_out_tiles)
    return counts


def test_counts_links_in_dense_cluster_without_comparing_all_pairs(spark, open_counts):
    words = random_words(random.Random(6), 150)
    rows = [(doc_id, " ".join([*words, f"visitor{doc_id}"])) for doc_id in range(5000)]
    components_df = JaccardJoin(corpus(spark, rows)).components()
    assert sorted_rows(components_df.groupBy("component_id", "n_links").count()) == [
        (0, 4999, 5000)
    ]
    assert open_counts == [1, 0]


def test_connects_transitive_cluster_without_comparing_all_pairs(
    spark, monkeypatch, open_counts
):
    """Excerpts are linked if they start within ten words of each other, so the first links to only a third of them."""
    monkeypatch.setattr(overlaps, "BLOCK_SETS", 64)
    words = random_words(random.Random(7), 300)
    starts = [node % 30 for node in range(900)] + [60, 61, 150]
    rows = [
        (node, " ".join([*words[start : start + 104], f"visitor{node}"]))
        for node, start in enumerate(starts)
    ]
    texts = table(spark, rows, "node bigint, text string")
    stat_exprs = ["101L AS n_shingles", "double(-node) AS met", "1L AS copies"]
    members = texts.selectExpr(
        "0L AS hub",
        "node",
        *stat_exprs,
        "CAST(array() AS array<bigint>) AS earlier_hubs",
    )
    links = find_links(
        members,
        texts,
        broadcast(spark, fit_shingle_order(texts, 5)),
        80,
        count_links=False,
    )
    assert dict(connected_components(links["node", "root"]).collect()) == dict.fromkeys(
        range(1, 900), 0
    ) | {901: 900}
    assert max(open_counts) < 2 * 64 and open_counts[-1] == 3


def test_texts_sharing_only_a_passage_are_pruned_before_tiling(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "BLOCK_SETS", 16)
    rng = random.Random(8)
    passage = random_words(rng, 200)
    texts = [passage + random_words(rng, 45) for _ in range(100)]
    rows = list(enumerate(map(" ".join, [*texts, [*texts[0], "more"]])))
    with patch.object(
        overlaps, "_link_tiles", wraps=overlaps._link_tiles
    ) as link_tiles_spy:
        assert sorted_rows(
            JaccardJoin(corpus(spark, rows)).components().drop("text_hash")
        ) == brute_force(rows)
    assert (
        2 <= sum(call.args[0].count() for call in link_tiles_spy.call_args_list) <= 10
    )


def test_mixed_width_sketches_never_overestimate_symmetric_difference():
    rng = random.Random(9)
    pool = [rng.getrandbits(63) for _ in range(700)]
    sets = [
        set(pool[start : start + size])
        for size in (0, 1, 70, 76, 140, 150, 600)
        for start in (0, 1, 9)
    ]
    items = np.array([item for item_set in sets for item in item_set])
    sizes = np.array(list(map(len, sets)))
    sketches = sketch_sets(items, sizes, 80)
    pairs = np.triu_indices(len(sets))
    bounds = difference_lower_bounds(
        sketches.flatten().to_numpy(), sketches.value_lengths().to_numpy(), *pairs
    )
    exact = np.array([len(sets[a] ^ sets[b]) for a, b in zip(*pairs, strict=True)])
    assert (
        (bounds <= exact).all()
        and (bounds % 2 == exact % 2).all()
        and (bounds[exact > 100] > 16).all()
    )


def test_settled_members_are_compared_only_with_unsettled_members(spark):
    members = spark.range(20_000).selectExpr(
        "0L AS hub", "id AS node", "100L AS n_shingles", "id > 3 AS settled"
    )
    assert sorted_rows(
        lay_out_tiles(members).select("settled", "meets").distinct()
    ) == [(False, 21), (True, 1)]


def test_similarity_threshold_is_inclusive(spark):
    words = random_words(random.Random(3), 200)
    rows = list(
        enumerate(
            map(" ".join, [words[:14], words[:12], words[50:154], words[50:133]]),
            start=1,
        )
    )
    components_df = (
        JaccardJoin(corpus(spark, rows))
        .components()
        .select("doc_id", "n_shingles", "component_id")
    )
    assert sorted_rows(components_df) == [
        (1, 10, 1),
        (2, 8, 1),
        (3, 100, 3),
        (4, 79, 4),
    ]


def test_keeps_one_representative_per_component(spark):
    rows = [(3, "a b"), (None, "c"), (5, "")] * 2 + [
        (3, "A b"),
        (4, "a  b"),
        (None, "a b"),
        (6, None),
    ]
    docs = with_clashing_columns(corpus(spark, rows), "leads", "turn")
    deduped_df = JaccardJoin(docs).representatives()
    assert deduped_df.dtypes == docs.dtypes
    actual = sorted_rows(
        (row.doc_id, row.text and row.text.lower()) for row in deduped_df.collect()
    )
    assert actual == [(3, "a b"), (5, ""), (5, ""), (6, None), (None, "c")]


def test_unique_documents_are_kept_without_being_shuffled(spark):
    rng = random.Random(10)
    rows = [(doc_id, " ".join(random_words(rng, 20))) for doc_id in range(500)]
    docs = table(
        spark, [*rows, rows[0], (500, rows[1][1])], "doc_id bigint, text string"
    )
    deduped_df = JaccardJoin(docs).representatives()
    assert sorted_rows(deduped_df) == sorted_rows(rows)
    assert max_exchange_rows(deduped_df) < 20


def test_empty_corpus_returns_no_rows(spark):
    assert JaccardJoin(corpus(spark, [])).components().count() == 0


def test_size_boundary_increases_when_small_sets_share_frequent_shingles():
    def get_boundary(collisions: float) -> int:
        return choose_size_boundary(
            [SizeClass(30, 1000, collisions, 0), SizeClass(400, 1000, collisions, 0)],
            80,
        )

    assert get_boundary(collisions=0) <= 30 < get_boundary(collisions=1e7) <= 400


def test_counts_overlaps_across_multiple_matrices(monkeypatch):
    monkeypatch.setattr(overlaps, "_MATRIX_CELLS", 20)
    rng = random.Random(4)
    sets = [set(rng.sample(range(60), size)) for size in (0, 5, 30, 40, 17)]
    items = np.array([item for item_set in sets for item in item_set])
    sizes = np.array(list(map(len, sets)))
    actual = count_overlaps(items, sizes, slice(3), slice(3, None))
    assert actual.tolist() == [[len(a & b) for b in sets[3:]] for a in sets[:3]]


def test_connected_components_on_long_chains(spark):
    shuffled = random.Random(5).sample(range(100, 160), 60)
    edges = [
        *zip(range(50), range(1, 51), strict=True),
        *zip(shuffled, shuffled[1:], strict=False),
        (200, 200),
        (1, 0),
    ]
    actual = dict(
        connected_components(table(spark, edges, "a bigint, b bigint")).collect()
    )
    assert actual == dict.fromkeys(range(1, 51), 0) | dict.fromkeys(
        range(101, 160), 100
    )


def test_query_matches_brute_force_on_sample_documents(spark, table_sets):
    rows = [
        (row["doc_id"], row["text"])
        for row in load_rows(table_sets["medium"], "documents")
    ]
    assert sorted_rows(
        near_duplicate_components(spark, table_sets["medium"])
    ) == brute_force(rows)
