"""Tests for product propensities against ridge logistic regression on the full one-hot encoded matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskloom.models import propensity
from riskloom.operators.counting import materialize_counts
from riskloom.plans.customers.offers import product_offer_list
from riskloom.schemas import DEMOGRAPHIC_COLUMNS, PRODUCT_COLUMNS
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import read_table
from tests.samples import contact, write_tables
from tests.support import load_rows, collect_sorted_rows


def ridge_probabilities(features: pd.DataFrame, labels: pd.Series) -> np.ndarray:
    x = np.column_stack(
        [np.ones(len(features)), pd.get_dummies(features).to_numpy(dtype=float)]
    )
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T @ (x * (p * (1 - p))[:, None]) + penalty,
            x.T @ (p - labels) + penalty @ weights,
        )
    return p


def test_offers_highest_propensity_product_not_already_held(
    spark, table_sets, tmp_path
):
    contacts = pd.DataFrame(load_rows(table_sets["odd"], "contacts"))
    offers = contacts.merge(
        product_offer_list(spark, table_sets["odd"], str(tmp_path)).toPandas(),
        validate="1:1",
    )
    features = contacts[list(DEMOGRAPHIC_COLUMNS)].assign(
        age=pd.cut(contacts.age, [18, 30, 40, 50, 60, 100])
    )
    for product in PRODUCT_COLUMNS:
        expected = ridge_probabilities(features, contacts[product])
        assert offers[f"{product}_propensity"].tolist() == pytest.approx(
            expected, rel=1e-9
        )
    for row in offers.to_dict("records"):
        candidates = {
            product: row[f"{product}_propensity"]
            for product in PRODUCT_COLUMNS
            if not row[product]
        }
        assert row["offer"] == max(candidates, key=candidates.get, default=None)

    outputs = OutputStore(spark, str(tmp_path))
    assert all(
        row.converged and row.rounds < 10
        for row in outputs.read("propensity_fits").collect()
    )
    assert outputs.read("propensity_weights").count() == 3 * (
        1 + features.nunique().sum()
    )


def test_fit_matches_reference_when_levels_exceed_dense_feature_limit(
    spark, table_sets, monkeypatch
):
    monkeypatch.setattr(propensity, "DENSE_FEATURES", 6)
    contacts_df = read_table(spark, table_sets["odd"], "contacts")
    model = propensity.fit_propensity(
        materialize_counts(contacts_df, "job", "loan"), "loan", ["job"]
    )
    scored = model.predict(contacts_df, "p").toPandas()
    assert model.converged
    assert scored.p.tolist() == pytest.approx(
        ridge_probabilities(scored[["job"]], scored.loan), rel=1e-7
    )


def test_propensity_equals_label_when_label_is_constant(spark, tmp_path):
    tables = write_tables(
        tmp_path / "alike",
        contacts=[contact(1, deposit=1), contact(2, deposit=1, job=None)],
    )
    assert collect_sorted_rows(product_offer_list(spark, tables)) == [
        (key, 1.0, 0.0, 0.0, "housing") for key in (1, 2)
    ]
    assert product_offer_list(spark, write_tables(tmp_path / "nobody")).isEmpty()
