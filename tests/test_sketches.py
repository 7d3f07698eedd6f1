"""Tests that approximate reports stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.plans.balances.distribution import approx_log_density
from riskloom.plans.balances.risk import approx_band_risk
from riskloom.plans.overview.reports import approx_group_quartiles
from riskloom.plans.quality.reports import approx_column_profile
from riskloom.plans.scores.reports import approx_gains_curve
from riskloom.schemas import CONTACTS_RAW_SCHEMA, DEMOGRAPHIC_COLUMNS
from tests.support import load_rows, load_valid_scores

pytestmark = pytest.mark.parametrize(
    "tables", ["medium", "odd", "extreme", "uniform", "empty"], indirect=True
)


def assert_near_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    values = np.array(values)
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def load_contacts_with_balance(tables: str) -> list[dict]:
    return [row for row in load_rows(tables, "contacts") if row["balance"] is not None]


def test_distinct_counts(spark, tables):
    raw_rows = load_rows(tables, "contacts_raw")
    profile = approx_column_profile(spark, tables).collect()
    assert [row.column_name for row in profile] == CONTACTS_RAW_SCHEMA.names
    for name, n_non_null, n_distinct in profile:
        values = [row[name] for row in raw_rows if row[name] is not None]
        assert n_non_null == len(values)
        assert n_distinct == pytest.approx(len(set(values)), rel=0.03)


def test_band_edges_approximate_quartiles_and_counts_are_exact(spark, tables):
    contacts = load_contacts_with_balance(tables)
    bands = sorted(approx_band_risk(spark, tables).collect())
    edges = [band.cut_from for band in bands[1:]]
    for edge, quantile in zip(edges, [0.25, 0.5, 0.75], strict=True):
        if contacts:
            assert_near_quantile(
                edge, [row["balance"] for row in contacts], quantile, 0.0005
            )
        else:
            assert edge is None
    counts = Counter(
        (bisect_right(edges, row["balance"]), row["in_default"]) for row in contacts
    )
    assert [(band.n, band.defaults) for band in bands] == [
        (counts[i, 0] + counts[i, 1], counts[i, 1]) for i in range(4)
    ]


def test_group_quartiles(spark, tables):
    groups = defaultdict(list)
    for row in load_contacts_with_balance(tables):
        if None not in (key := tuple(row[name] for name in DEMOGRAPHIC_COLUMNS)):
            groups[key].append(row["balance"])
    actual = approx_group_quartiles(spark, tables).collect()
    assert {row[:3]: row.n for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for row in actual:
        for estimate, quantile in [(row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)]:
            assert_near_quantile(estimate, groups[row[:3]], quantile, 0.002)
        fence_offset = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - fence_offset,
            row.q3 + fence_offset,
        )


def test_gains_curve(spark, tables):
    outcomes = {row["id"]: row["in_default"] for row in load_rows(tables, "contacts")}
    matched_rows = [row for row in load_valid_scores(tables) if row["id"] in outcomes]
    scores = np.array([row["probability"] for row in matched_rows])
    labels = np.array([outcomes[row["id"]] for row in matched_rows])
    curve = sorted(approx_gains_curve(spark, tables).collect())
    assert [point.pct for point in curve] == (
        list(range(1, 101)) if matched_rows else []
    )
    assert [point.cutoff for point in curve] == sorted(
        (point.cutoff for point in curve), reverse=True
    )
    for point in curve:
        assert_near_quantile(point.cutoff, scores, 1 - point.pct / 100, 0.001)
        meets_cutoff = scores >= point.cutoff
        assert (point.reviewed, point.found) == (
            meets_cutoff.sum(),
            labels[meets_cutoff].sum(),
        )
        assert point.gain == (
            pytest.approx(point.found / labels.sum()) if labels.any() else None
        )
        assert point.pct < 100 or meets_cutoff.all()


def test_log_density(spark, tables):
    balances = np.array(
        [row["balance"] for row in load_contacts_with_balance(tables)], dtype=float
    )
    curves = sorted(approx_log_density(spark, tables).collect())
    if len(set(balances)) < 2:
        assert curves == []
        return
    for measure, values in {
        "balance": balances,
        "log": np.log(balances + abs(balances.min()) + 1),
    }.items():
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        exact_kde = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * np.sqrt(2 * np.pi))
        points = [point for point in curves if point.measure == measure]
        assert [point.x for point in points] == pytest.approx(grid, rel=1e-9)
        assert [point.density for point in points] == pytest.approx(
            exact_kde, abs=0.005 * exact_kde.max()
        )
