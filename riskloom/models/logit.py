"""Unpenalised logistic regression with standard errors, Wald tests and confidence intervals.

MLlib's estimators return finite coefficients even when the classes are separated and no maximum likelihood estimate
exists. Newton's method detects this case, since its steps converge to zero only at a true maximum, and its information
matrix gives the standard errors. Each iteration is one aggregation over the frequency table.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, least, lit, log1p

from riskloom.functions.ratios import total, weighted_mean
from riskloom.functions.statistics import logistic, two_sided_normal_tail, zero_below
from riskloom.operators.frames import literal_rows

log = logging.getLogger(__name__)

INTERCEPT = "intercept"
# The 97.5th percentile of the standard normal distribution, for 95% confidence intervals.
INTERVAL_Z = 1.959964

_MAX_PASSES = 100
_STEP_TOLERANCE = 1e-9
_SINGULAR_CONDITION = 1e12
_NEGLIGIBLE_GAIN = 1e-12

_MODEL_SCHEMA = (
    "term_no int, term string, coefficient double, std_error double, n bigint, "
    "log_likelihood double, pseudo_r2 double, converged boolean, passes int"
)


@dataclass(frozen=True)
class LogitModel:
    """A fitted model whose first term is the intercept. Estimates are empty if there is no unique finite maximum."""

    features: tuple[str, ...]
    n: int
    passes: int
    coefficients: tuple[float, ...] = ()
    std_errors: tuple[float, ...] = ()
    log_likelihood: float | None = None
    pseudo_r2: float | None = None

    @property
    def converged(self) -> bool:
        return bool(self.coefficients)

    def probability(self) -> Column:
        """Return the predicted probability, or null if a feature is null or the fit did not converge."""
        if not self.converged:
            return lit(None).cast("double")
        return zero_below(
            logistic(_dot(self.coefficients, [lit(1.0), *map(col, self.features)]))
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its Wald test, 95% CI and odds ratio. Models are saved in this format."""
        terms = (INTERCEPT, *self.features)
        estimates = list(zip(self.coefficients, self.std_errors, strict=True)) or [
            (None, None)
        ] * len(terms)
        fit_stats = (
            self.n,
            self.log_likelihood,
            self.pseudo_r2,
            self.converged,
            self.passes,
        )
        rows = [(i, term, *estimates[i], *fit_stats) for i, term in enumerate(terms)]
        coefficient = col("coefficient")
        std_error = col("std_error")
        return literal_rows(spark, rows, _MODEL_SCHEMA).withColumns(
            {
                "z": coefficient / std_error,
                "p_value": zero_below(two_sided_normal_tail(coefficient / std_error)),
                "ci_low": coefficient - std_error * INTERVAL_Z,
                "ci_high": coefficient + std_error * INTERVAL_Z,
                "odds_ratio": exp(coefficient),
            }
        )

    @classmethod
    def from_summary(cls, summary: DataFrame) -> LogitModel:
        """Load a model from its saved ``summary``."""
        rows = sorted(summary.collect(), key=lambda row: row.term_no)
        first_row = rows[0]
        estimate_rows = rows if first_row.converged else []
        return cls(
            features=tuple(row.term for row in rows[1:]),
            n=first_row.n,
            passes=first_row.passes,
            coefficients=tuple(row.coefficient for row in estimate_rows),
            std_errors=tuple(row.std_error for row in estimate_rows),
            log_likelihood=first_row.log_likelihood,
            pseudo_r2=first_row.pseudo_r2,
        )


def fit_logit(counts: DataFrame, label: str, features: Sequence[str]) -> LogitModel:
    """Fit a 0/1 ``label`` on numeric ``features`` by maximum likelihood. Rows with a null in either are dropped."""
    features = tuple(features)
    counts = counts.dropna(subset=[label, *features])
    n, positives, means, ranges = counts.agg(
        total("n"),
        total("n", col(label) == 1),
        array(*map(weighted_mean, features)),
        array(*[F.max(name).cast("double") - F.min(name) for name in features]),
    ).first()
    if positives in (0, n):
        return _failed_fit(features, n, 0, "the label has fewer than two values")

    likelihood = _LogLikelihood(counts, label, features)
    # Features are centred on ``centre`` to keep the equations well conditioned.
    # The dot product of the absolute coefficients and ``term_bounds`` bounds the log odds of any row.
    centre = np.array(means)
    term_bounds = np.array([1.0, *ranges])
    beta = np.array([math.log(positives / (n - positives)), *np.zeros(len(features))])
    null_ll = positives * math.log(positives / n) + (n - positives) * math.log1p(
        -positives / n
    )
    best_ll, step = null_ll, np.zeros_like(beta)
    for passes in range(1, _MAX_PASSES + 1):
        candidate_ll, gradient, information = likelihood.at(beta + step, centre)
        if candidate_ll < best_ll - 1e-10 * abs(best_ll):
            step /= 2
            continue
        beta, best_ll = beta + step, candidate_ll
        covariance = _try_invert(information)
        if covariance is None:
            return _failed_fit(
                features,
                n,
                passes,
                "the features are collinear or separate the classes",
            )
        step = covariance @ gradient
        step_norm = np.abs(step) @ term_bounds
        if step_norm <= min(0.1, _STEP_TOLERANCE * (1 + np.abs(beta) @ term_bounds)):
            uncentre = _shift(-centre)
            std_errors = np.sqrt(np.diag(uncentre @ covariance @ uncentre.T))
            log.info(
                "The fit on %s converged after %d passes", ", ".join(features), passes
            )
            coefficients = tuple((uncentre @ (beta + step)).tolist())
            return LogitModel(
                features,
                n,
                passes,
                coefficients,
                tuple(std_errors.tolist()),
                best_ll,
                1 - best_ll / null_ll,
            )
        if step_norm > 0.5 and gradient @ step < _NEGLIGIBLE_GAIN:
            return _failed_fit(features, n, passes, "the features separate the classes")
        offset = information[0, 1:] / information[0, 0]
        centre = centre + offset
        beta = _shift(offset) @ beta
        step = _shift(offset) @ step
    return _failed_fit(features, n, _MAX_PASSES, "the estimates did not settle")


class _LogLikelihood:
    """Computes a frequency table's log likelihood, gradient and information matrix in one Spark aggregation."""

    def __init__(self, counts: DataFrame, label: str, features: Sequence[str]):
        self._counts = counts.select(
            (col(label) * 2.0 - 1).alias("_sign"), "n", *features
        )
        self._features = features
        self._names = [f"_term_{i}" for i in range(len(features) + 1)]
        self._terms = list(map(col, self._names))
        n, margin = col("n"), col("_margin")
        # Use exp(-|margin|) to avoid overflow and cancellation for rows far from the decision boundary.
        exp_neg_abs = exp(-F.abs(margin))
        residual = n * col("_sign") * logistic(-margin)
        curvature = n * exp_neg_abs / F.pow(1 + exp_neg_abs, 2)
        self._sums = [
            F.sum(n * (least(margin, lit(0.0)) - log1p(exp_neg_abs))),
            *[F.sum(residual * term) for term in self._terms],
            *[
                F.sum(curvature * a * b)
                for a, b in combinations_with_replacement(self._terms, 2)
            ],
        ]

    def at(
        self, beta: np.ndarray, centre: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        terms = [
            lit(1.0),
            *[
                col(name) - mean
                for name, mean in zip(self._features, centre.tolist(), strict=True)
            ],
        ]
        centred = self._counts.withColumns(dict(zip(self._names, terms, strict=True)))
        margin = col("_sign") * _dot(beta.tolist(), self._terms)
        log_likelihood, *sums = (
            centred.withColumn("_margin", margin).agg(*self._sums).first()
        )
        num_terms = len(beta)
        upper = np.zeros((num_terms, num_terms))
        upper[np.triu_indices(num_terms)] = sums[num_terms:]
        return log_likelihood, np.array(sums[:num_terms]), upper + np.triu(upper, 1).T


def _dot(coefficients: Sequence[float], terms: Sequence[Column]) -> Column:
    return sum(
        (term * weight for weight, term in zip(coefficients, terms, strict=True)),
        lit(0.0),
    )


def _shift(offset: np.ndarray) -> np.ndarray:
    """Return the matrix that transforms coefficients when the feature centre is shifted by ``offset``."""
    matrix = np.eye(len(offset) + 1)
    matrix[0, 1:] = offset
    return matrix


def _try_invert(information: np.ndarray) -> np.ndarray | None:
    """Return the inverse, or None if the matrix is numerically singular after scaling to a unit diagonal."""
    sqrt_diag = np.sqrt(np.diag(information))
    if not sqrt_diag.all():
        return None
    scale = np.outer(sqrt_diag, sqrt_diag)
    if np.linalg.cond(information / scale) > _SINGULAR_CONDITION:
        return None
    return np.linalg.inv(information / scale) / scale


def _failed_fit(
    features: tuple[str, ...], n: int, passes: int, reason: str
) -> LogitModel:
    log.warning("There is no unique finite fit on %s: %s", ", ".join(features), reason)
    return LogitModel(features, n, passes)
