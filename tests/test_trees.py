"""Tests that compare the decision tree with an exhaustive search and evaluate the forest on held-out customers."""

from __future__ import annotations

import hashlib
from collections import Counter
from fractions import Fraction
from itertools import accumulate, pairwise
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from riskloom.models.forest import fit_forest
from riskloom.models.tree import grow_tree
from riskloom.plans.modelling import studies
from riskloom.plans.modelling.analysis import BalanceModels
from riskloom.plans.modelling.reports import tree_thresholds
from riskloom.plans.modelling.validation import default_model_cross_validation
from riskloom.plans.terms import DEFAULT_OUTCOME
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import read_table
from tests.brute_force import candidate_gains, fit_logistic_regression, split_contacts
from tests.samples import contact, write_tables
from tests.support import close_to, collect_sorted_rows, table


def build_exhaustive_tree(
    rows: list[tuple[int, int]], node_id: int = 1, depth: int = 0
) -> list[tuple]:
    if not rows:
        return []
    n = len(rows)
    positives = sum(label for _, label in rows)
    row_counts = Counter(value for value, _ in rows)
    default_counts = Counter(value for value, label in rows if label)
    splits, left_count, left_positives = [], 0, 0
    for value, next_value in pairwise(sorted(row_counts)):
        left_count = left_count + row_counts[value]
        left_positives = left_positives + default_counts[value]
        children = [
            (left_count, left_positives),
            (n - left_count, positives - left_positives),
        ]
        splits.append(
            (
                sum(Fraction(k * (size - k), size) for size, k in children),
                (value + next_value) / 2,
            )
        )
    threshold = min(splits)[1] if splits and depth < 3 and 0 < positives < n else None
    nodes = [
        (
            node_id,
            depth,
            n,
            positives,
            2 * (positives / n) * (1 - positives / n),
            threshold,
        )
    ]
    if threshold is not None:
        nodes += build_exhaustive_tree(
            [row for row in rows if row[0] < threshold], 2 * node_id, depth + 1
        )
        nodes += build_exhaustive_tree(
            [row for row in rows if row[0] > threshold], 2 * node_id + 1, depth + 1
        )
    return nodes


def leaf_rate(tree: list[tuple], value: int, node_id: int = 1) -> float:
    _, _, n, positives, _, threshold = next(node for node in tree if node[0] == node_id)
    return (
        positives / n
        if threshold is None
        else leaf_rate(tree, value, 2 * node_id + (value >= threshold))
    )


def within_fences(tables: str) -> tuple[list[dict], list[dict]]:
    splits = split_contacts(tables)
    q1, q3 = np.percentile(
        [row["balance"] for split in splits for row in split], [25, 75]
    )
    iqr_margin = 1.5 * (q3 - q1)
    return tuple(
        [row for row in split if q1 - iqr_margin <= row["balance"] <= q3 + iqr_margin]
        for split in splits
    )


def assert_calibrated(scored: list, training: list[dict]) -> None:
    """Assert that the mean probability is close to the training default rate, overall and for overdrawn customers."""
    assert len({(row.balance, row.probability) for row in scored}) == len(
        {row.balance for row in scored}
    )
    assert all(0 <= row.probability <= 1 for row in scored)
    for upper_bound in (np.inf, 0):
        default_rate = fmean(
            row["in_default"] for row in training if row["balance"] < upper_bound
        )
        assert fmean(
            row.probability for row in scored if row.balance < upper_bound
        ) == pytest.approx(default_rate, rel=0.15)


@pytest.mark.parametrize(
    "tables", ["medium", "odd", "extreme", "uniform", "empty"], indirect=True
)
def test_tree_thresholds(spark, tables):
    expected = build_exhaustive_tree(
        [(row["balance"], row["in_default"]) for row in split_contacts(tables)[0]]
    )
    assert collect_sorted_rows(tree_thresholds(spark, tables)) == [
        close_to(node) for node in sorted(expected)
    ]


@pytest.mark.parametrize(
    ("labelled", "threshold"),
    [
        ([(-400, 1), (-365, 1), (-364, 0), (0, 0)], -364.5),
        ([(1, 1), (2, 0), (3, 0), (4, 1)], 1.5),
    ],
    ids=["midpoint", "tie"],
)
def test_root_split_threshold(spark, labelled, threshold):
    counts_df = table(
        spark,
        [(*row, 10**11) for row in labelled],
        "balance int, in_default int, n bigint",
    )
    assert (
        collect_sorted_rows(grow_tree(counts_df, DEFAULT_OUTCOME, "balance"))[0][-1]
        == threshold
    )


@pytest.mark.parametrize("rows_per_balance", [10**5, 10**11])
def test_forest_predicts_constant_default_rate_with_large_weights(
    spark, rows_per_balance
):
    class_counts = {0: rows_per_balance * 98 // 100, 1: rows_per_balance * 2 // 100}
    weighted_rows = [
        (balance, label, n)
        for balance in range(41)
        for label, n in class_counts.items()
    ]
    counts_df = table(spark, weighted_rows, "balance int, in_default int, n bigint")
    scored_df = counts_df.select(
        fit_forest(counts_df, "in_default", ["balance"]).probability()
    )
    assert [row[0] for row in scored_df.collect()] == pytest.approx(
        [0.02] * 82, rel=0.02
    )


@pytest.mark.parametrize(
    "report", [studies.model_risk_report, studies.threshold_discovery_report]
)
def test_rare_outcome_stays_calibrated_with_few_distinct_balances(
    spark, tmp_path, report
):
    base_columns = {
        name: lit(value) for name, value in contact(0).items() if name != "id"
    }
    overrides = {
        "balance": expr("int(id % 41 - 20)"),
        "in_default": expr("int(id div 41 % 1000 = 0)"),
    }
    spark.range(820_000).withColumns(base_columns | overrides).write.parquet(
        str(tmp_path / "contacts.parquet")
    )
    means_df = report(spark, str(tmp_path)).selectExpr(
        "avg(probability)", "avg(probability) FILTER (WHERE balance < 0)"
    )
    assert tuple(means_df.first()) == pytest.approx((0.001, 0.001), rel=0.1)


def test_forest_learns_feature_interaction(spark):
    grid_df = spark.range(400).selectExpr(
        "id div 20 AS x", "id % 20 / 2 AS y", "100L AS n"
    )
    counts_df = grid_df.withColumn("label", expr("int(x >= 12 AND y < 3)"))
    scored_df = counts_df.withColumn(
        "p", fit_forest(counts_df, "label", ["x", "y"]).probability()
    )
    assert scored_df.where("int(p > 0.5) != label").isEmpty()


def test_forest_recovers_known_threshold_with_and_without_outliers(spark, tmp_path):
    balances = [*range(-1000, 2000), *range(90_000, 90_050)]
    contacts = [
        contact(x, balance=x, in_default=int(x < -700 and x % 10 > 0)) for x in balances
    ]
    report = studies.forest_outlier_comparison(
        spark, write_tables(tmp_path, contacts=contacts)
    )
    positive_metrics = report.where("entry = 'class_1'").collect()
    assert len(positive_metrics) == 2 and all(
        row.precision_score > 0.8 and row.recall_score > 0.95
        for row in positive_metrics
    )


def test_trimmed_bin_statistics_match_threshold_report_scores(spark, table_sets):
    tables = table_sets["small"]
    scores = studies.threshold_discovery_report(spark, tables).toPandas()
    trimmed = studies.model_risk_report(spark, tables, trim_outliers=True).toPandas()
    assert (
        len(scores)
        == len(trimmed)
        == len(scores := scores.merge(trimmed, on=["id", "balance", "probability"]))
    )

    rows = scores[(scores.balance > -1700) & (scores.balance <= 500)]
    rows = rows.assign(hi=-(-rows.balance // 100) * 100, place=rows.probability.rank())
    bins = [rows[rows.hi == hi] for hi in range(-1600, 501, 100)]
    h_statistic = (
        sum(
            len(bin_rows) * (bin_rows.place.mean() - rows.place.mean()) ** 2
            for bin_rows in bins
            if len(bin_rows)
        )
        / rows.place.var()
    )
    means = [
        (
            (bin_rows.probability.mean(), bin_rows.place.mean())
            if len(bin_rows)
            else (0.0, None)
        )
        for bin_rows in bins
    ]
    expected = [
        (
            -1600 + 100 * i,
            len(bin_rows),
            bin_rows.in_default.sum(),
            *means[i],
            h_statistic,
        )
        for i, bin_rows in enumerate(bins)
    ]
    assert collect_sorted_rows(
        studies.trimmed_forest_evaluation(spark, tables).drop("p_value")
    ) == close_to(expected)


def test_cross_validation_matches_reference_models(spark, table_sets, tmp_path):
    contacts = pd.DataFrame(sum(split_contacts(table_sets["small"]), []))
    folds = contacts.id.map(
        lambda key: int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 5
    )
    metrics_df = default_model_cross_validation(
        spark, table_sets["small"], str(tmp_path)
    )
    report = {row[:2]: row for row in metrics_df.collect()}
    assert len(report) == 15
    for fold in range(5):
        training = contacts[folds != fold]
        held_out = contacts[folds == fold]
        (intercept, slope), _, _ = fit_logistic_regression(
            training.to_dict("records"), ["balance"]
        )
        x, y = held_out.balance.to_numpy(), held_out.in_default.to_numpy()
        tree = build_exhaustive_tree(
            list(zip(training.balance, training.in_default, strict=True))
        )
        reference_scores = {
            "logit": 1 / (1 + np.exp(-intercept - slope * x)),
            "tree": np.array([leaf_rate(tree, value) for value in x]),
        }
        for model, p in reference_scores.items():
            auc = (np.sign(p[y == 1, None] - p[y == 0]).mean() + 1) / 2
            assert report[model, fold][2:] == close_to(
                (len(y), y.sum(), p.mean(), ((p - y) ** 2).mean(), auc)
            )
        assert report["forest", fold].mean_probability == pytest.approx(
            training.in_default.mean(), rel=0.4
        )
    summary = {
        row.model: row
        for row in OutputStore(spark, str(tmp_path))
        .read("cross_validation_summary")
        .collect()
    }
    assert summary["forest"].auc_mean == close_to(
        fmean(report["forest", fold].auc for fold in range(5))
    )
    assert summary["forest"].auc_mean > 0.7


def test_cross_validation_returns_null_metrics_for_empty_input(spark, table_sets):
    report = default_model_cross_validation(spark, table_sets["empty"], folds=2)
    assert [row[2:] for row in collect_sorted_rows(report)] == [
        (0, 0, None, None, None)
    ] * 6


def test_forest_identifies_held_out_defaults(spark, table_sets, tmp_path):
    training, held_out = split_contacts(table_sets["medium"])
    report = studies.model_risk_report(spark, table_sets["medium"], str(tmp_path))
    scored = sorted(report.collect(), key=lambda row: (-row.probability, row.id))

    assert {row[:3] for row in scored} == {
        (row["id"], row["balance"], row["in_default"]) for row in held_out
    }
    assert_calibrated(scored, training)
    assert [row.place for row in scored] == list(range(1, len(held_out) + 1))
    assert all(row.predicted == (row.probability > 0.5) for row in scored)
    cumulative_defaults = list(accumulate(row.in_default for row in scored))
    assert [row.gain for row in scored] == close_to(
        [count / cumulative_defaults[-1] for count in cumulative_defaults]
    )
    assert scored[len(scored) // 5].gain > 0.6

    outputs = OutputStore(spark, str(tmp_path))
    means = {
        row.balance: row.mean_probability
        for row in outputs.read("forest_probability_by_balance").collect()
    }
    assert means == close_to({row.balance: row.probability for row in scored})
    accuracy = fmean(row.predicted == row.in_default for row in scored)
    assert outputs.read("forest_classification").first().accuracy == close_to(accuracy)
    assert outputs.read("forest_change_point").first().balance < 0
    assert outputs.read("forest_bin_rank_test").first().p_value < 1e-100
    assert (
        0
        <= max(
            row.p_adjusted
            for row in outputs.read("forest_differing_bin_pairs").collect()
        )
        < 0.05
    )


def test_probabilities_are_independent_of_held_out_labels_and_row_order(
    spark, table_sets, tmp_path
):
    training, held_out = split_contacts(table_sets["odd"])
    flipped_rows = [{**row, "in_default": 1 - row["in_default"]} for row in held_out]
    original_df = read_table(spark, table_sets["odd"], "contacts")
    altered_df = read_table(
        spark,
        write_tables(tmp_path, contacts=flipped_rows + training[::-1]),
        "contacts",
    ).repartition(5)
    original_scores, altered_scores = (
        collect_sorted_rows(BalanceModels(df).forest_scores.drop("in_default"))
        for df in (original_df, altered_df)
    )
    assert original_scores == altered_scores
    assert len({row[-1] for row in original_scores}) > 10


def test_trimmed_forest_change_point_maximizes_gain(spark, table_sets, tmp_path):
    training, held_out = within_fences(table_sets["medium"])
    report = studies.threshold_discovery_report(
        spark, table_sets["medium"], str(tmp_path)
    )
    scored = sorted(report.collect(), key=lambda row: (row.balance, row.id))

    assert sorted(row.id for row in scored) == sorted(row["id"] for row in held_out)
    assert_calibrated(scored, training)
    _, split_index = max(candidate_gains(scored, ["probability"]))
    expected = [
        (position, position > split_index) for position in range(1, len(scored) + 1)
    ]
    assert [(row.place, row.after_break) for row in scored] == expected
    change_point = (
        OutputStore(spark, str(tmp_path)).read("trimmed_forest_change_point").first()
    )
    assert (change_point.balance, change_point.probability) == (
        scored[split_index].balance,
        scored[split_index].probability,
    )


def test_each_forest_is_evaluated_on_its_own_held_out_set(spark, table_sets):
    tables = table_sets["small"]
    report = studies.forest_outlier_comparison(spark, tables).collect()
    held_out = {
        "with_outliers": split_contacts(tables)[1],
        "without_outliers": within_fences(tables)[1],
    }
    assert len(report) == 8
    for row in report:
        labels = [contact["in_default"] for contact in held_out[row.variant]]
        assert row.support == {
            "class_0": labels.count(0),
            "class_1": labels.count(1),
        }.get(row.entry, len(labels))
        assert row.accuracy > 0.95


@pytest.mark.parametrize("tables", ["uniform", "empty"], indirect=True)
def test_probabilities_are_zero_without_defaults(spark, tables):
    scored = (
        BalanceModels(read_table(spark, tables, "contacts")).forest_gains().collect()
    )
    assert [(row.probability, row.gain) for row in scored] == [(0.0, None)] * len(
        split_contacts(tables)[1]
    )
