"""Brute-force reference implementations shared by several test modules."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

import numpy as np

from tests.support import is_held_out, load_rows


def split_contacts(tables: str) -> tuple[list[dict], list[dict]]:
    """Split the contacts with a non-null balance into training and held-out sets."""
    contacts = [
        row for row in load_rows(tables, "contacts") if row["balance"] is not None
    ]
    return [row for row in contacts if not is_held_out(row["id"])], [
        row for row in contacts if is_held_out(row["id"])
    ]


def fit_logistic_regression(
    rows: list[dict], features: list[str]
) -> tuple[np.ndarray, np.ndarray, float]:
    """Regress ``in_default`` on the features and return the coefficients, standard errors and log likelihood."""
    x = np.array([[1, *[row[name] for name in features]] for row in rows], dtype=float)
    y = np.array([row["in_default"] for row in rows])
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        p = np.exp(-np.logaddexp(0, -x @ beta))
        covariance = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
        beta += covariance @ x.T @ (y - p)
    return (
        beta,
        np.sqrt(np.diag(covariance)),
        float(np.sum(y * (x @ beta) - np.logaddexp(0, x @ beta))),
    )


def candidate_gains(rows: list[dict], columns: list[str]) -> list[tuple[Fraction, int]]:
    """Return the exact gain and split index of each candidate change point, one after every fifth row."""
    n = len(rows)
    prefix_sums = [
        list(accumulate((Fraction(str(row[name])) for row in rows), initial=0))
        for name in columns
    ]
    return [
        (
            Fraction(m * (n - m), n)
            * sum((s[m] / m - (s[-1] - s[m]) / (n - m)) ** 2 for s in prefix_sums),
            m,
        )
        for m in range(5, n - 1, 5)
    ]
