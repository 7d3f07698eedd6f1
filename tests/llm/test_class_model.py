"""Tests for the class bigram model against a Python reference, and for exchange clustering on known word classes."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import class_model
from riskloom.llm.class_model import fit_class_model, score_texts
from riskloom.llm.exchange import (
    CONTEXTS_SCHEMA,
    find_best_class,
    count_successors,
    log_likelihood,
    merge_contexts,
)
from riskloom.llm.queries import class_model_scores
from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    sorted_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import close_to, load_rows

PARTS_OF_SPEECH = [
    ["the", "a", "my"],
    ["cat", "dog", "fox", "hen"],
    ["sees", "likes", "bites"],
]


def make_grammatical_docs(seed: int, num_docs: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, " ".join(rng.choice(part) for part in PARTS_OF_SPEECH * rng.randint(1, 9)))
        for n in range(num_docs)
    ]


def unigram_scores(rows: list[tuple], train_rows: list[tuple]) -> list[tuple]:
    counts = Counter(token for _, text in train_rows for token in [*words_of(text), ""])
    num_tokens, results = counts.total(), []
    for doc_id, text in rows:
        tokens = [*words_of(text), ""]
        score = math.fsum(
            math.log10((counts[token] + 0.1) / (num_tokens + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        results.append(
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                num_tokens,
                score,
            )
        )
    return close_to(sorted_rows(results))


@pytest.fixture(scope="module")
def model(spark):
    return fit_class_model(
        corpus(spark, make_grammatical_docs(0, 300)), class_count=4, ending_groups=5
    )


@pytest.fixture(scope="module")
def class_of(model) -> dict[str, int]:
    return {row["word"]: model.classes[row["unit"]] for row in model.head.to_pylist()}


def test_exchange_clustering_recovers_known_classes(class_of):
    assigned_classes = [
        sorted({class_of[word] for word in part}) for part in [[""], *PARTS_OF_SPEECH]
    ]
    assert sorted(assigned_classes) == [[0], [1], [2], [3]]


@pytest.mark.usefixtures("as_if_large")
def test_bigrams_are_emitted_once_and_counted_in_both_directions(spark):
    sequences = np.random.default_rng(2).zipf(1.5, (3, 2000)) % 20
    part_counts = np.array([1, 5, 2, *[1] * 17])
    expected = Counter()
    partials = []
    for sequence in sequences:
        bigrams = list(pairwise(sequence.tolist()))
        expected.update(
            entry for a, b in bigrams for entry in [(a, 2 * b), (b, 2 * a + 1)]
        )
        partials.append(
            pa.table(
                list(count_successors(sequence[:-1], sequence[1:], part_counts)),
                ["unit", "neighbours", "counts"],
            )
        )
        assert (
            sum(map(len, partials[-1]["counts"])) == len(set(bigrams))
            and partials[-1].num_rows == part_counts.sum()
        )
    contexts = merge_contexts(
        spark.createDataFrame(pa.concat_tables(partials), CONTEXTS_SCHEMA),
        len(part_counts),
    ).collect()
    assert sorted(row.unit for row in contexts) == list(range(20))
    assert {
        (unit, neighbour): n
        for unit, *arrays in contexts
        for neighbour, n in zip(*arrays, strict=True)
    } == expected


def test_find_best_class_maximises_log_likelihood():
    rng = np.random.default_rng(1)
    sequence = rng.zipf(1.5, 3000) % 20
    counts = np.zeros((20, 20))
    classes = np.array([0, *rng.integers(1, 5, 19)])
    np.add.at(counts, (np.roll(sequence, 1), sequence), 1)
    membership = np.eye(5)[classes]
    for unit in range(1, 20):
        candidates = [
            np.eye(5)[np.where(np.arange(20) == unit, target, classes)]
            for target in range(1, 5)
        ]
        expected = 1 + np.argmax(
            [
                log_likelihood(candidate.T @ counts @ candidate)
                for candidate in candidates
            ]
        )
        context_counts = (
            counts[unit] @ membership,
            counts[:, unit] @ membership,
            counts[unit, unit],
        )
        assert (
            find_best_class(
                membership.T @ counts @ membership, classes[unit], *context_counts
            )
            == expected
        )


def test_score_combines_transition_and_emission_probabilities(spark, model, class_of):
    sequence = [
        "",
        *[
            token
            for _, text in make_grammatical_docs(0, 300)
            for token in [*text.split(), ""]
        ],
    ]
    word_counts = Counter(sequence[1:])
    transition_counts = Counter(pairwise(map(class_of.get, sequence)))
    token_counts = Counter(map(class_of.get, sequence[1:]))
    type_counts = Counter(class_of.values())

    def probability(previous: str, word: str) -> float:
        a, b = class_of[previous], class_of[word]
        return (
            (transition_counts[a, b] + 0.1)
            / (token_counts[a] + 0.4)
            * (word_counts[word] + 0.1)
            / (token_counts[b] + 0.1 * (type_counts[b] + 1))
        )

    rows = [(0, "The cat sees a hen bites"), (1, "bites hen a sees cat the"), (2, "")]
    expected = [
        sum(
            math.log10(probability(*pair))
            for pair in pairwise(["", *words_of(text), ""])
        )
        for _, text in rows
    ]
    grammatical, ungrammatical, empty = (
        score_texts(corpus(spark, rows), model).orderBy("doc_id").collect()
    )
    assert [grammatical.score, ungrammatical.score, empty.score] == close_to(expected)
    assert (
        grammatical.base_score == close_to(ungrammatical.base_score)
        and grammatical.perplexity < 4 < 1000 < ungrammatical.perplexity
    )


@pytest.mark.usefixtures("as_if_large")
def test_scores_edge_cases_with_most_words_outside_broadcast_vocabulary(
    spark, monkeypatch
):
    monkeypatch.setattr(class_model, "_HEAD_WORDS", 6)
    rows = edge_case_rows() + [
        (100 + n, text) for n, text in make_grammatical_docs(2, 50)
    ]
    docs, train_docs = (
        with_clashing_columns(corpus(spark, subset), "score", "tail")
        for subset in (rows, rows[::2])
    )
    scores = score_texts(
        docs, fit_class_model(train_docs, class_count=5, sweeps=1)
    ).collect()
    assert sorted_rows(row[:5] for row in scores) == unigram_scores(rows, rows[::2])
    assert all(-math.inf < row.score < 0 for row in scores)


def test_handles_empty_training_or_scoring_corpus(spark, model):
    untrained = fit_class_model(corpus(spark, []), class_count=10, sweeps=1)
    scores = score_texts(corpus(spark, [(1, "two words")]), untrained)
    assert sorted_rows(scores) == close_to([(1, 3, 0, 0, 0.0, -3.0, 10.0)])
    assert score_texts(corpus(spark, []), model).count() == 0


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, table_sets):
    rows = [
        (row["doc_id"], row["text"])
        for row in load_rows(table_sets["small"], "documents")
    ]
    train_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 10]
    scores = class_model_scores(spark, table_sets["small"]).collect()
    assert sorted_rows((row.doc_id, *row[2:6]) for row in scores) == unigram_scores(
        rows, train_rows
    )
    held_out = [row for row in scores if row.held_out]
    assert len(held_out) == len(rows) - len(train_rows)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
