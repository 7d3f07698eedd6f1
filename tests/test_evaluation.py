"""Tests for classifier evaluation metrics and top-k score selection."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.operators import evaluation
from riskloom.plans.scores.reports import score_discrimination
from tests.support import (
    close_to,
    load_rows,
    collect_sorted_rows,
    table,
    load_valid_scores,
)


def test_precision_and_recall_match_known_values(spark):
    confusion_df = table(
        spark,
        [(1, 1, 28), (1, 0, 82), (0, 1, 10), (0, 0, 6986)],
        "truth int, guess int, n bigint",
    )
    report_df = evaluation.classification_scores(confusion_df, "truth", col("guess"))
    assert collect_sorted_rows(report_df) == [
        pytest.approx(("class_0", 0.99, 1.00, 0.99, 6996, 0.99), abs=0.005),
        pytest.approx(("class_1", 0.74, 0.25, 0.38, 110, 0.99), abs=0.005),
        pytest.approx(("macro", 0.86, 0.63, 0.69, 7106, 0.99), abs=0.005),
        pytest.approx(("weighted", 0.98, 0.99, 0.98, 7106, 0.99), abs=0.005),
    ]


def test_top_scores_skip_unmatched_keys(spark):
    scores_df = spark.range(500).withColumn("score", col("id") / 500)
    details_df = table(
        spark, [(0, "a"), (1, "b"), (2, "c"), (499, "d")], "id bigint, note string"
    )
    top_df = evaluation.top_scores_with_details(scores_df, details_df, "id", "score", 3)
    assert collect_sorted_rows(top_df.select("place", "note")) == [
        (1, "d"),
        (2, "c"),
        (3, "b"),
    ]


def test_discrimination_metrics_match_brute_force(spark, tables):
    labels = {row["id"]: row["in_default"] for row in load_rows(tables, "contacts")}
    scores = [
        (row["probability"], labels[row["id"]])
        for row in load_valid_scores(tables)
        if row["id"] in labels
    ]
    negatives, positives = (
        np.array([score for score, label in scores if label == target])
        for target in (0, 1)
    )
    auc = float(np.mean(np.sign(positives[:, None] - negatives) + 1) / 2)
    thresholds = {score for score, _ in scores}
    ks = max(
        abs(np.mean(positives >= threshold) - np.mean(negatives >= threshold))
        for threshold in thresholds
    )
    tp_fp_counts = {
        threshold: (np.sum(positives >= threshold), np.sum(negatives >= threshold))
        for threshold in thresholds
    }
    best_f1_and_threshold = max(
        (2 * tp / (tp + fp + len(positives)), threshold)
        for threshold, (tp, fp) in tp_fp_counts.items()
    )
    assert collect_sorted_rows(score_discrimination(spark, tables)) == [
        close_to((len(scores), auc, 2 * auc - 1, ks, *best_f1_and_threshold))
    ]


def test_discrimination_metrics_require_both_classes(spark, table_sets):
    assert collect_sorted_rows(score_discrimination(spark, table_sets["uniform"])) == [
        (12, None, None, None, 0.0, 0.1)
    ]
    assert collect_sorted_rows(score_discrimination(spark, table_sets["empty"])) == [
        (0, None, None, None, None, None)
    ]
