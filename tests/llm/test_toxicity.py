"""Tests for the toxicity model on synthetic insults, their misspellings and held-out labels."""

from __future__ import annotations

import random
from statistics import fmean

import numpy as np
import pytest

from riskloom.llm.queries import toxicity_scores
from riskloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import corpus, edge_case_rows, random_text, with_clashing_columns
from tests.support import load_rows, table

# Synthetic insults mapped to misspellings that do not appear in the training data.
MISSPELLINGS = {
    "blockwazzock": "blokwazzock",
    "jerkwumpus": "jerkwumpuss",
    "vexykrunk": "vexxykrunk",
}
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_text_with_insults(rng: random.Random, insults: list[str]) -> str:
    return " ".join(
        [
            random_text(rng, 20),
            *rng.choices(insults or ["also"], k=2),
            random_text(rng, 20),
        ]
    )


def training_data() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    return [
        (doc_id, make_text_with_insults(rng, [*MISSPELLINGS] * is_toxic))
        for doc_id, is_toxic in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = training_data()
    return fit_toxicity(
        corpus(spark, rows), table(spark, labels, LABEL_SCHEMA), rows_per_label=200
    )


def score_texts(spark, texts: list, model) -> list[float]:
    scored_df = score_toxicity(corpus(spark, list(enumerate(texts))), model)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_flags_unseen_misspellings_but_not_clean_texts(spark, model):
    rng = random.Random(1)
    assert (
        min(
            score_texts(
                spark,
                [
                    make_text_with_insults(rng, [word.upper()])
                    for word in MISSPELLINGS.values()
                ],
                model,
            )
        )
        > 0.5
    )
    assert (
        max(
            score_texts(
                spark, [make_text_with_insults(rng, []) for _ in range(30)], model
            )
        )
        < 0.1
    )


def test_score_uses_full_text_and_is_independent_of_adjacent_rows(spark, model):
    prefix = random_text(random.Random(2), 20_000)
    clean_score, toxic_score, repeat_score = score_texts(
        spark, [prefix, prefix + " jerkwumpus" * 1000, prefix], model
    )
    assert clean_score == repeat_score < 0.1 < 0.9 < toxic_score


def test_model_is_unaffected_by_duplicates_invalid_labels_and_partitioning(
    spark, model
):
    rows, labels = training_data()
    dirty_labels = [*labels[::-1], *labels[:9], (0, 0), (None, 1), (1, None), (2, 7)]
    refit_model = fit_toxicity(
        corpus(spark, rows + rows[:9], 7),
        table(spark, dirty_labels, LABEL_SCHEMA),
        rows_per_label=200,
    )
    assert np.array_equal(refit_model.vectors, model.vectors) and np.array_equal(
        refit_model.weights, model.weights
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = with_clashing_columns(corpus(spark, edge_case_rows()), "score", "toxic")
    scored_df = score_toxicity(
        docs,
        fit_toxicity(docs, table(spark, [(n, n % 2) for n in range(12)], LABEL_SCHEMA)),
    )
    assert scored_df.columns == docs.columns and scored_df.filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(edge_case_rows())
    assert (
        scored_df.filter("doc_id IN (1, 2, 3)").select("score").distinct().count() == 1
    )


def test_handles_no_labels_single_label_and_empty_corpus(spark, model):
    docs = corpus(spark, [(1, "some text")])
    assert score_texts(
        spark, ["text"], fit_toxicity(docs, table(spark, [], LABEL_SCHEMA))
    ) == [0]
    assert (
        score_texts(
            spark, ["text"], fit_toxicity(docs, table(spark, [(1, 1)], LABEL_SCHEMA))
        )[0]
        > 0.9
    )
    assert score_texts(spark, [], model) == []


def test_held_out_accuracy(spark, table_sets):
    labels = {
        row["doc_id"]: row["toxic"] for row in load_rows(table_sets["medium"], "labels")
    }
    predictions = toxicity_scores(spark, table_sets["medium"]).collect()
    assert len(predictions) == 1000 and all(
        row.predicted == (row.score >= 0.3) for row in predictions
    )
    clean, toxic = (
        [row for row in predictions if row.held_out and labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert fmean(a.score > b.score for a in toxic for b in clean) > 0.9
    assert (
        fmean(row.predicted for row in toxic) > 0.6
        and fmean(row.predicted for row in clean) < 0.05
    )
