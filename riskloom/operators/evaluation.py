"""Evaluation metrics for binary classifiers with 0/1 labels."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    element_at,
    get,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from riskloom.functions.ratios import total, weighted_mean
from riskloom.operators.frames import complete_combinations
from riskloom.operators.joins import join_by_unique_key
from riskloom.operators.ordering import add_running_totals
from riskloom.operators.rates import Outcome
from riskloom.runtime import materialize, store

_SCORES = ("precision_score", "recall_score", "f1_score")
# Size of the ``top_scores_with_details`` shortlist, as a multiple of the requested row count.
_SHORTLIST_FACTOR = 4


def predicted_class(probability_col: str, threshold: float = 0.5) -> Column:
    """Return 1 where the probability is strictly above the threshold, else 0."""
    return (col(probability_col) > threshold).cast("tinyint")


def classification_scores(
    counts: DataFrame, label_col: str, prediction: Column
) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and accuracy.

    A metric with a zero denominator is reported as 0.
    """

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    def build_entry(name: str, scores: list[Column], support: Column) -> Column:
        score_cols = [
            score.alias(score_name)
            for score, score_name in zip(scores, _SCORES, strict=True)
        ]
        return struct(lit(name).alias("entry"), *score_cols, support.alias("support"))

    def build_class_entry(class_label: int) -> Column:
        is_actual = col(label_col) == class_label
        is_predicted = prediction == class_label
        actual, predicted, correct = (
            total("n", cond)
            for cond in (is_actual, is_predicted, is_actual & is_predicted)
        )
        scores = [
            safe_divide(correct, predicted),
            safe_divide(correct, actual),
            safe_divide(correct * 2, predicted + actual),
        ]
        return build_entry(f"class_{class_label}", scores, actual)

    accuracy = safe_divide(total("n", col(label_col) == prediction), F.sum("n"))
    metrics_df = counts.agg(
        build_class_entry(0).alias("zero"),
        build_class_entry(1).alias("one"),
        accuracy.alias("accuracy"),
    )
    neg, pos = col("zero"), col("one")
    total_support = neg.support + pos.support
    macro = [(neg[name] + pos[name]) / 2 for name in _SCORES]
    weighted = [
        safe_divide(neg[name] * neg.support + pos[name] * pos.support, total_support)
        for name in _SCORES
    ]
    entries = array(
        neg,
        pos,
        build_entry("macro", macro, total_support),
        build_entry("weighted", weighted, total_support),
    )
    return metrics_df.select(inline(entries), "accuracy")


def gains_by_row(df: DataFrame, label_col: str, score_col: str, key: str) -> DataFrame:
    """Compute cumulative gain and lift per row, ranked by descending score and then ascending ``key``.

    Adds the rank (``place``), the cumulative positive count (``found``), the cumulative fractions of all rows
    (``seen_share``) and of all positives (``gain``), and the ``lift`` over random selection.
    """
    cumulative_df = add_running_totals(
        df, [desc(score_col), key], {"place": lit(1), "found": label_col}
    )
    row_fraction = try_divide("place", "place_total")
    gain = try_divide("found", "found_total")
    metric_cols = {
        "seen_share": row_fraction,
        "gain": gain,
        "lift": try_divide(gain, row_fraction),
    }
    return cumulative_df.withColumns(metric_cols).drop("place_total", "found_total")


def gains_by_percentile(
    df: DataFrame, label_col: str, score_col: str, relative_error: float
) -> DataFrame:
    """Compute the gains curve for each ``pct`` from 1 to 100 without sorting the input.

    Each ``cutoff`` is an approximate score quantile whose rank is off by at most ``relative_error`` of the rows.
    The counts of rows (``reviewed``) and positives (``found``) at or above the cutoff are exact.
    Empty input produces an empty result.
    """
    scored_df = store(df.select(label_col, score_col))
    cutoffs = scored_df.approxQuantile(
        score_col, [(100 - pct) / 100 for pct in range(1, 101)], relative_error
    )
    sorted_cutoffs = sorted(set(cutoffs))
    bucketizer = Bucketizer(
        splits=[-math.inf, *(sorted_cutoffs or [0.0]), math.inf],
        inputCol="_score",
        outputCol="_bucket",
    )
    # Adding zero normalizes -0.0 to 0.0, so it does not fall below a cutoff of 0.
    bucketed_df = bucketizer.transform(
        scored_df.withColumn("_score", col(score_col) + 0.0)
    )
    first_pct = get(
        lit([0, *[cutoffs.index(cutoff) + 1 for cutoff in sorted_cutoffs]]),
        col("_bucket").cast("int"),
    )
    pct_counts = bucketed_df.groupBy(first_pct.alias("pct")).agg(
        count("*").alias("n"), total(label_col).alias("ones")
    )
    running_window = Window.orderBy("pct")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_positives = F.sum("ones").over(running_window)
    return complete_combinations(
        pct_counts, {"pct": range(1, len(cutoffs) + 1)}, {"ones": 0}
    ).select(
        "pct",
        element_at(lit(cutoffs).cast("array<double>"), col("pct")).alias("cutoff"),
        F.sum("n").over(running_window).alias("reviewed"),
        cumulative_positives.alias("found"),
        try_divide(cumulative_positives, F.sum("ones").over(full_window)).alias("gain"),
    )


def top_scores_with_details(
    scores_df: DataFrame, details_df: DataFrame, key: str, score_col: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` highest scores that join to ``details_df`` on the unique ``key``, ranked in ``place``.

    A broadcast shortlist of the highest scores usually yields enough matches, so neither table is
    shuffled. Otherwise, this falls back to joining the full tables.
    """
    order = [desc(score_col), key]
    shortlist_df = broadcast(scores_df.orderBy(*order).limit(top_n * _SHORTLIST_FACTOR))
    top_df = materialize(
        details_df.join(shortlist_df, key).orderBy(*order).limit(top_n)
    )
    if top_df.count() < top_n:
        top_df = (
            join_by_unique_key(details_df, scores_df, key).orderBy(*order).limit(top_n)
        )
    return top_df.withColumn("place", row_number().over(Window.orderBy(*order)))


def threshold_sweep(counts: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Evaluate each distinct score as the ``threshold`` at or above which a row is predicted positive.

    Returns the row and positive counts at that score (``n``, ``ones``), the same counts at or above it
    (``flagged``, ``found``), and the points of the precision-recall and ROC curves.
    """
    grouped = counts.groupBy(col(score_col).alias("threshold"))
    score_counts = grouped.agg(
        total("n").alias("n"), total("n", col(label_col) == 1).alias("ones")
    )
    return add_running_totals(
        score_counts, [desc("threshold")], {"flagged": "n", "found": "ones"}
    ).selectExpr(
        *score_counts.columns,
        "flagged",
        "found",
        "found / flagged AS precision_score",
        "try_divide(found, found_total) AS recall_score",
        "2 * found / (flagged + found_total) AS f1_score",
        "try_divide(flagged - found, flagged_total - found_total) AS false_alarm_rate",
    )


def discrimination_metrics(sweep_df: DataFrame) -> DataFrame:
    """Summarize a ``threshold_sweep`` in one row. Metrics that need both classes are null if either is absent.

    ``auc`` is the probability that a positive outscores a negative, with ties counting half, and ``gini`` is
    ``2 * auc - 1``. ``ks`` is the Kolmogorov-Smirnov statistic between the classes' score distributions.
    ``best_threshold`` is the highest threshold that maximizes F1.
    """
    u_statistic = "sum((n - ones) * (found - ones / 2))"
    auc = f"try_divide({u_statistic}, double(sum(ones)) * sum(n - ones))"
    return sweep_df.selectExpr(
        "coalesce(sum(n), 0) AS n",
        f"{auc} AS auc",
        f"2 * {auc} - 1 AS gini",
        "max(abs(recall_score - false_alarm_rate)) AS ks",
        "max(f1_score) AS best_f1",
        "max(struct(f1_score, threshold)).threshold AS best_threshold",
    )


def probability_scores(
    counts: DataFrame, outcome: Outcome, probability_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the row count, outcome count, ``mean_probability``, ``brier`` score and ``auc`` per group.

    The metrics are null for a group whose probabilities are all null. ``auc`` counts ties as half and is null
    unless the group contains both classes.
    """
    count_exprs = [
        total("n").alias("n"),
        total("n", col(outcome.flag) == 1).alias("ones"),
    ]
    score_counts = counts.groupBy(*by, probability_col).agg(*count_exprs)
    p = col(probability_col)
    positives = col("ones")
    negatives = col("n") - col("ones")
    ranked_df = add_running_totals(
        materialize(score_counts), [desc(probability_col)], {"found": "ones"}, by
    )
    u_statistic = F.sum(when(p.isNotNull(), negatives * (col("found") - positives / 2)))
    return ranked_df.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.sum(positives).alias(outcome.count),
        weighted_mean(p).alias("mean_probability"),
        (
            F.sum(positives * F.pow(1 - p, 2) + negatives * F.pow(p, 2)) / F.sum("n")
        ).alias("brier"),
        try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
