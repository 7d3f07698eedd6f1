"""Tests for customer segmentation, verified on the full dummy-encoded feature matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskloom.models import kmeans
from riskloom.plans.customers import value
from riskloom.plans.customers.analysis import CustomerValueAnalysis
from riskloom.schemas import FLAG_COLUMNS
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import read_table
from tests.samples import contact, make_message, write_tables
from tests.support import close_to, load_rows, collect_sorted_rows, table

BASELINES = {
    "tier": 1,
    "age_group": "18-30",
    "job": "admin.",
    "marital": "divorced",
    "education": "primary",
}


def within_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def nearest(points: np.ndarray, centroids: list[np.ndarray]) -> np.ndarray:
    centroids = np.array(centroids)
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(k), []
    for _ in range(15):
        centroids = rng.choice(points, k)
        for _ in range(20):
            labels = nearest(points, centroids)
            centroids = [points[labels == label].mean(axis=0) for label in set(labels)]
        costs.append(within_sum_of_squares(points, labels))
    return min(costs)


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, table_sets):
    return table_sets[request.param]


@pytest.fixture(scope="module")
def outputs(spark, tables, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("segments"))
    value.value_segmentation(spark, tables, output_dir)
    return OutputStore(spark, output_dir)


@pytest.fixture(scope="module")
def customers(spark, tables, outputs) -> pd.DataFrame:
    segmented = outputs.read("value_segmentation").toPandas()
    scored = value.customer_value_score(spark, tables).toPandas()
    assert len(segmented.merge(scored)) == len(segmented) == len(scored)
    demographics = pd.DataFrame(load_rows(tables, "contacts"))[
        ["id", "job", "marital", "education"]
    ]
    return segmented.merge(scored).merge(demographics)


@pytest.fixture(scope="module")
def points(customers) -> np.ndarray:
    dummies = [
        pd.get_dummies(customers[name]).drop(columns=baseline)
        for name, baseline in BASELINES.items()
    ]
    return pd.concat([customers["total_score"], *dummies], axis=1).to_numpy(dtype=float)


def test_segments_converge_and_cost_no_more_than_score_only_baseline(customers, points):
    segments = customers["segment"].to_numpy()
    centroids = [points[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    assert [centroid[0] for centroid in centroids] == sorted(
        (centroid[0] for centroid in centroids), reverse=True
    )
    assert (nearest(points, centroids) + 1 == segments).mean() >= 0.999
    score_only_labels = customers["total_score"].clip(2, 5).to_numpy()
    assert within_sum_of_squares(points, segments) <= within_sum_of_squares(
        points, score_only_labels
    )


def test_elbow_costs_are_close_to_reference_kmeans(spark, tables, points):
    elbow = collect_sorted_rows(value.segment_elbow(spark, tables))
    total_ss = within_sum_of_squares(points, np.zeros(len(points)))
    assert [row[:3] for row in elbow] == [
        close_to((k, len(points), total_ss)) for k in range(1, 11)
    ]
    assert elbow[0][3] == close_to(total_ss)
    for k, _, _, cost in elbow[1:]:
        assert cost == pytest.approx(best_kmeans_cost(points, k), rel=0.08)


def test_segment_profile_matches_segmentation(spark, tables, customers):
    expected = [
        (
            segment,
            len(group),
            group.total_score.mean(),
            group.balance.mean(),
            group.balance.sum(),
        )
        + tuple(min(group[name].mode(), default=None) for name in BASELINES)
        for segment, group in customers.groupby("segment")
    ]
    assert collect_sorted_rows(value.segment_profile(spark, tables)) == [
        close_to(row) for row in expected
    ]


def test_top_segment_composition_matches_segmentation(spark, tables, customers):
    expected = [
        (dimension, level, len(group), (group.segment == 1).sum())
        for dimension in ("age_group", "job", "marital", "education")
        for level, group in customers.groupby(dimension)
    ]
    assert collect_sorted_rows(value.top_segment_composition(spark, tables)) == sorted(
        expected
    )


def test_scatter_and_box_plot_outputs_match_segmented_customers(outputs, customers):
    cell_counts = customers.groupby(["balance", "total_score", "segment"]).size()
    assert collect_sorted_rows(outputs.read("segment_scatter")) == [
        (*cell, n) for cell, n in cell_counts.items()
    ]
    box_stats = outputs.read("ordinary_balance_box").first()
    assert (box_stats.n, box_stats.q2) == (len(customers), customers.balance.median())


def test_identical_customers_form_one_segment(spark, table_sets):
    analysis = CustomerValueAnalysis(
        read_table(spark, table_sets["uniform"], "contacts")
    )
    assert {row.segment for row in analysis.segmented.collect()} == {1}
    assert {row.wcss for row in analysis.elbow().collect()} == {0.0}


def test_empty_input_produces_no_segments(spark, table_sets):
    analysis = CustomerValueAnalysis(read_table(spark, table_sets["empty"], "contacts"))
    assert analysis.segmented.isEmpty()
    assert collect_sorted_rows(analysis.elbow()) == [
        (k, 0, 0.0, 0.0) for k in range(1, 11)
    ]


def test_elbow_wcss_for_four_clusters_matches_segmentation_cost(
    outputs, customers, points
):
    cost = within_sum_of_squares(points, customers["segment"].to_numpy())
    assert outputs.read("segment_elbow").where("k = 4").first().wcss == close_to(cost)


@pytest.mark.parametrize("large", [False, True])
def test_clustering_includes_all_rare_levels_with_small_init_sample(
    spark, monkeypatch, request, large
):
    monkeypatch.setattr(kmeans, "START_SAMPLE", 8)
    if large:
        request.getfixturevalue("as_if_large")
    frequent_rows = [
        (score, job, 900) for score in range(1, 7) for job in ("a", "baseline", None)
    ]
    rows = frequent_rows + [(i % 9, f"note {i // 2} " * 20, 1) for i in range(300)]
    counts_df = table(spark, rows, "score int, job string, n bigint")
    clustering = kmeans.Clustering(
        counts_df, kmeans.Features(["score"], {"job": "baseline"}), [3]
    )
    clustered = clustering.clustered(3).toPandas()
    clustered = clustered.loc[clustered.index.repeat(clustered.n)]
    matrix = pd.concat(
        [clustered.score, pd.get_dummies(clustered.job).drop(columns="baseline")],
        axis=1,
    ).to_numpy(dtype=float)
    labels = clustered.cluster.to_numpy()
    assert matrix.shape == (16_500, 152)
    costs = {
        1: within_sum_of_squares(matrix, 0 * labels),
        3: within_sum_of_squares(matrix, labels),
    }
    assert clustering.costs() == close_to(costs)
    assert (
        nearest(matrix, [matrix[labels == label].mean(axis=0) for label in range(3)])
        == labels
    ).all()


def test_elbow_point_is_furthest_below_chord():
    assert kmeans.find_elbow_point({1: 100, 2: 60, 3: 25, 4: 22, 5: 20}) == 3
    assert kmeans.find_elbow_point({1: 4, 2: 3, 3: 2, 4: 1}) == 2


@pytest.mark.parametrize("k", [None, 12])
def test_segment_count_uses_explicit_k_or_elbow_point(spark, table_sets, tmp_path, k):
    segmented = value.elbow_segmentation(
        spark, table_sets["odd"], str(tmp_path), k
    ).toPandas()
    curve = OutputStore(spark, str(tmp_path)).read("segment_elbow").collect()
    expected_k = k or kmeans.find_elbow_point({row.k: row.wcss for row in curve})
    assert sorted((row.k, row.chosen) for row in curve) == [
        (i, i == expected_k) for i in range(1, 11)
    ]
    mean_scores = segmented.groupby("segment").total_score.mean()
    assert set(segmented.k) == {expected_k}
    assert (
        list(mean_scores.index) == list(range(1, expected_k + 1))
        and mean_scores.is_monotonic_decreasing
    )


def test_new_contacts_are_assigned_to_saved_segments(
    spark, tables, customers, tmp_path
):
    known_rows = load_rows(tables, "contacts")
    raw_rows = [
        {**row, **{flag: "YES" if row[flag] else " yes" for flag in FLAG_COLUMNS}}
        for row in known_rows
    ]
    feed = [make_message(i, row.pop("id"), **row) for i, row in enumerate(raw_rows)]
    extra_messages = [
        make_message(-1, None, job="never seen"),
        make_message(-2, None, job=None),
    ]
    output_dir = str(tmp_path / "output")
    assert value.segment_new_contacts(
        spark, write_tables(tmp_path / "first", contacts=known_rows), output_dir
    ).isEmpty()

    updated_tables = write_tables(
        tmp_path / "later",
        contacts=[contact(1)],
        contact_feed=feed + feed[:5] + extra_messages,
    )
    null_job_row, unseen_job_row, *assignments = collect_sorted_rows(
        value.segment_new_contacts(spark, updated_tables, output_dir)
    )
    expected = {
        row.id: (row.tier, row.total_score, row.segment)
        for row in customers.itertuples()
    }
    assert assignments == [
        (msg["message_id"], msg["id"], *expected.get(msg["id"], [None] * 3))
        for msg in feed
    ]
    assert null_job_row[2:] == unseen_job_row[2:] and None not in unseen_job_row[2:]


def test_new_contacts_are_unassigned_without_existing_customers(spark, tmp_path):
    assignments_df = value.segment_new_contacts(
        spark, write_tables(tmp_path, contact_feed=[make_message(1, 7)])
    )
    assert collect_sorted_rows(assignments_df) == [(1, 7, None, None, None)]
