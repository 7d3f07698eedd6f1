"""Test quality metrics against a Python reference, and the label model against known accuracies and held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from riskloom.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from riskloom.llm.quality import QualityFilter, compute_text_metrics
from riskloom.llm.queries import quality_verdicts
from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    random_text,
    sorted_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import get_final_plan, load_rows, table

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "A",
        "ab",
        "🙂",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\x85",
        " ",
    ]
    rows = (
        edge_case_rows()
        + [(100 + n, "".join(rng.choices(parts, k=n))) for n in range(300)]
        + [(99, "la " * 50_000)]
    )
    verdicts = QualityFilter(
        with_clashing_columns(corpus(spark, rows), "kept", "n_words")
    ).verdicts()
    assert sorted_rows(verdicts.select(BASE_COLUMNS)) == sorted_rows(
        brute_force(*row) for row in rows
    )
    assert verdicts.filter(
        "kept IS NULL OR (base_failed AND kept) OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_known_accuracies_and_downweights_noisy_rule(spark):
    rng = random.Random(1)
    acc_good = (0.98, 0.95, 0.9, 0.6)
    acc_bad = (0.9, 0.7, 0.8, 0.5)

    def sample_votes() -> list[int]:
        label, accuracies = (GOOD, acc_good) if rng.random() < 0.7 else (BAD, acc_bad)
        return [
            (
                ABSTAIN
                if rng.random() < 0.2
                else label if rng.random() < accuracy else -label
            )
            for accuracy in accuracies
        ]

    model = fit_label_model(
        table(spark, [(sample_votes(),) for _ in range(30_000)], "votes array<int>"),
        "votes",
        4,
    )
    assert (model.good_share, *model.on_good, *model.on_bad) == pytest.approx(
        (0.7, *acc_good, *acc_bad), abs=0.025
    )
    patterns = [
        lit([GOOD, ABSTAIN, ABSTAIN, BAD]),
        lit([BAD, ABSTAIN, ABSTAIN, GOOD]),
        lit([ABSTAIN] * 4),
    ]
    good_score, bad_score, abstain_score = (
        spark.range(1).select(*map(model.probability, patterns)).first()
    )
    assert bad_score < 0.1 < 0.9 < good_score and abstain_score == pytest.approx(
        model.good_share
    )


def test_drops_low_quality_rows_and_preserves_good_rows_regardless_of_id(spark):
    rng = random.Random(2)
    good_rows = [
        (doc_id, random_text(rng, rng.randint(50, 400)))
        for doc_id in [*range(60), None, 7]
    ]
    bad_rows = [
        (7, random_text(rng, 99).replace(" ", "### ")),
        (None, random_text(rng, 99).upper().replace(" ", "!! ")),
        (70, None),
    ]
    docs = with_clashing_columns(
        corpus(spark, good_rows + good_rows[:1] + bad_rows), "kept", "votes"
    )
    quality_filter = QualityFilter(docs)
    assert sorted_rows(quality_filter.kept()) == sorted_rows(
        (*row, *docs.first()[2:]) for row in good_rows + good_rows[:1]
    )
    assert quality_filter.rule_accuracies().filter("on_good > 0.9").count() == len(
        quality_filter.rules
    )


@pytest.mark.parametrize("size", [0, 200])
def test_drops_no_rows_from_empty_or_clean_corpus(spark, size):
    rng = random.Random(3)
    assert (
        QualityFilter(
            corpus(spark, [(n, random_text(rng, 50 + n)) for n in range(size)])
        )
        .kept()
        .count()
        == size
    )


def test_metrics_plan_has_no_python_udf_or_shuffle(spark):
    metrics_df = compute_text_metrics(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert not re.search("Exchange|Python|Arrow", get_final_plan(metrics_df))


def test_query_agrees_with_held_out_labels(spark, table_sets):
    verdicts = quality_verdicts(spark, table_sets["medium"]).collect()
    docs = load_rows(table_sets["medium"], "documents")
    expected = [brute_force(row["doc_id"], row["text"]) for row in docs]
    assert sorted_rows(row[:7] for row in verdicts) == sorted_rows(expected)
    labels = {
        row["doc_id"]: row["quality"]
        for row in load_rows(table_sets["medium"], "labels")
    }
    confusion = Counter(
        (labels.get(row.doc_id), row.kept) for row in verdicts if not row.base_failed
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] < 0.1 * confusion[0, False]
    )
