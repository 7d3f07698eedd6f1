"""Tests for logistic regression against a NumPy reference fit, including degenerate inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskloom.models.logit import LogitModel, fit_logit
from riskloom.plans.modelling.reports import logit_fit, logit_score, logit_with_products
from riskloom.sources.outputs import OutputStore
from tests.brute_force import fit_logistic_regression, split_contacts
from tests.support import close_to, collect_sorted_rows, table

CELL_SCHEMA = "x int, flag int, y int, n bigint"


def test_logit_fit_and_scores(spark, tables, tmp_path):
    train_rows, holdout_rows = split_contacts(tables)
    coefficients, std_errors, log_likelihood = fit_logistic_regression(
        train_rows, ["balance"]
    )
    null_log_likelihood = fit_logistic_regression(train_rows, [])[2]

    summary = {
        row.term: row[1:] for row in logit_fit(spark, tables, str(tmp_path)).collect()
    }
    for term, coef, se in zip(
        ["intercept", "balance"], coefficients, std_errors, strict=True
    ):
        p = math.erfc(abs(coef / se) / math.sqrt(2))
        wald = (
            coef,
            se,
            coef / se,
            p if p >= 1e-300 else 0,
            coef - 1.959964 * se,
            coef + 1.959964 * se,
        )
        assert summary[term] == close_to(
            (
                *wald,
                len(train_rows),
                log_likelihood,
                1 - log_likelihood / null_log_likelihood,
            ),
            rel=1e-6,
        )
    assert OutputStore(spark, str(tmp_path)).read("logit_fit").first().converged

    intercept, coef = coefficients
    assert collect_sorted_rows(logit_score(spark, tables)) == [
        close_to(
            (
                row["id"],
                row["balance"],
                row["in_default"],
                1 / (1 + math.exp(-intercept - coef * row["balance"])),
            )
        )
        for row in sorted(holdout_rows, key=lambda row: row["id"])
    ]


def test_logit_with_products(spark, tables):
    contacts = sum(split_contacts(tables), [])
    features = ["balance", "housing", "loan"]
    coefficients, std_errors, _ = fit_logistic_regression(contacts, features)
    assert {
        row.term: row[1:] for row in logit_with_products(spark, tables).collect()
    } == {
        term: close_to((coef, se, math.exp(coef), len(contacts)), rel=1e-7)
        for term, coef, se in zip(
            ["intercept", *features], coefficients, std_errors, strict=True
        )
    }


@pytest.mark.parametrize(
    ("features", "cells"),
    [
        (["x"], []),
        (["x"], [(1, 0, 0, 5), (2, 0, 0, 5)]),
        (["x"], [(7, 0, 0, 5), (7, 0, 1, 2)]),
        (["x"], [(1, 0, 1, 3), (2, 0, 0, 50), (90, 0, 0, 4)]),
        (["x"], [(-9, 0, 1, 3), (0, 0, 1, 10), (0, 0, 0, 50), (5, 0, 0, 40)]),
        (
            ["x", "flag"],
            [(1, 0, 1, 3), (1, 0, 0, 3), (4, 0, 1, 1), (4, 0, 0, 9), (2, 1, 0, 9)],
        ),
        (["x", "flag"], [(0, 0, 1, 3), (0, 0, 0, 3), (5, 1, 1, 1), (5, 1, 0, 9)]),
    ],
    ids=[
        "no rows",
        "one class",
        "one value",
        "separated",
        "touching",
        "flag without ones",
        "collinear",
    ],
)
def test_estimates_are_null_without_unique_finite_mle(spark, features, cells):
    counts_df = table(spark, cells, CELL_SCHEMA)
    model = fit_logit(counts_df, "y", features)
    assert not model.converged
    assert model.n == sum(cell[-1] for cell in cells)
    assert {
        (row.coefficient, row.p_value, row.pseudo_r2)
        for row in model.summary(spark).collect()
    } == {(None,) * 3}
    assert counts_df.filter(model.probability().isNotNull()).isEmpty()


@pytest.mark.parametrize(
    "cells",
    [
        [(0, 0, 0, 10**12), (0, 0, 1, 10**10), (900, 0, 0, 10**12), (900, 0, 1, 7)],
        [(-5, 0, 1, 40), (70_000, 0, 0, 1), (70_001, 0, 1, 1), (70_002, 0, 0, 5)],
        [
            (0, 0, 1, 30),
            (0, 0, 0, 70),
            (50, 0, 1, 5),
            (50, 0, 0, 95),
            (2**31 - 1, 0, 0, 1),
        ],
        [
            (0, 0, 1, 3000),
            (0, 0, 0, 7000),
            (50, 0, 1, 5),
            (50, 0, 0, 9995),
            (20_000, 0, 1, 1),
        ],
    ],
    ids=["huge counts", "barely overlapping", "far outlier", "misclassified outlier"],
)
def test_ill_conditioned_fits_converge_to_zero_gradient(spark, cells):
    intercept, coef = fit_logit(
        table(spark, cells, CELL_SCHEMA), "y", ["x"]
    ).coefficients
    x, _, y, n = np.array(cells, dtype=float).T
    fitted = np.exp(-np.logaddexp(0, -intercept - coef * x))
    assert [fitted @ n, fitted @ (n * x)] == close_to([y @ n, y @ (n * x)], rel=1e-8)


def test_model_save_load_round_trip(spark, tmp_path):
    for model in (
        LogitModel(("x",), 9, 4, (0.1 + 0.2, -1e-17), (0.5, 0.25), -3.5, 0.1),
        LogitModel(("x",), 0, 0),
    ):
        OutputStore(spark, str(tmp_path)).table("model").publish(model.summary(spark))
        assert (
            LogitModel.from_summary(OutputStore(spark, str(tmp_path)).read("model"))
            == model
        )
