"""L2-regularised logistic regression on one-hot encoded categorical columns of any cardinality.

The weights are stored in a DataFrame with one row per level. They are fitted by the conjugate gradient method,
preconditioned with the exact Hessian for the most frequent levels and with its diagonal for the rest. When the exact
Hessian covers every level, this is equivalent to Newton's method.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    when,
)

from riskloom.functions.binning import constant_array
from riskloom.functions.ratios import total
from riskloom.functions.statistics import logistic
from riskloom.models.indicators import indicator_names, with_parameters
from riskloom.models.logit import INTERCEPT
from riskloom.operators.counting import roll_up
from riskloom.operators.frames import literal_rows
from riskloom.operators.joins import Lookup, join_by_unique_key
from riskloom.runtime import materialize, store

log = logging.getLogger(__name__)

# Maximum number of features in the exact Hessian. Raising it saves iterations but does not change the result.
DENSE_FEATURES = 256
_MAX_ROUNDS, _TOLERANCE = 200, 1e-9
# A step cannot increase the loss as long as no row's log odds change by more than this.
_MAX_STEP_SIZE = 1.5


@dataclass(frozen=True)
class PropensityModel:
    """A fitted model with one ``weight`` per ``feature``, or a ``constant`` propensity if the label has one class."""

    columns: Sequence[str]
    weights: DataFrame
    constant: float | None
    converged: bool
    rounds: int

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's propensity score as column ``name``. Levels not seen in training have no effect."""
        if self.constant is not None:
            return df.withColumn(name, lit(self.constant))
        terms_df = _with_terms(df, _features(self.columns), self.weights, "weight")
        return terms_df.withColumn(name, logistic(_sum_of_parameters())).drop(
            "parameters"
        )


def fit_propensity(
    counts: DataFrame, label: str, columns: Sequence[str]
) -> PropensityModel:
    """Fit a propensity model to a frequency table.

    Minimises the total log loss plus half the sum of squared weights. The intercept is not penalised.
    """
    training_df = counts.groupBy(*columns).agg(
        F.sum("n").alias("n"), total("n", col(label) == 1).alias("ones")
    )
    n, n_positive = training_df.agg(total("n"), total("ones")).first()
    if n_positive in (0, n):
        empty_weights = literal_rows(
            counts.sparkSession, [], "feature string, weight double"
        )
        return PropensityModel(
            columns, empty_weights, float(n_positive > 0), converged=True, rounds=0
        )
    state = _OptimizerState(
        training_df, _features(columns), math.log(n_positive / (n - n_positive))
    )
    n_iter = 0
    converged = False
    while n_iter < _MAX_ROUNDS and not converged:
        n_iter = n_iter + 1
        converged = state.advance() < _TOLERANCE
    if not converged:
        log.warning("The propensity for %s did not settle in %d rounds", label, n_iter)
    return PropensityModel(
        columns, state.features.select("feature", "weight"), None, converged, n_iter
    )


class _OptimizerState:
    """Conjugate gradient state.

    ``rows`` holds the current log odds. ``features`` holds the weights and the latest gradient and search direction.
    """

    def __init__(self, df: DataFrame, feature_cols: list[Column], intercept: float):
        self._names = feature_cols
        self._last_descent = 0.0
        counts = materialize(
            roll_up(
                df.select(explode(array(*feature_cols)).alias("feature"), "n").dropna(),
                "feature",
            )
        )
        top_features = (
            counts.orderBy(desc("n"), "feature").limit(DENSE_FEATURES).collect()
        )
        slots = literal_rows(
            df.sparkSession,
            enumerate(row.feature for row in top_features),
            "slot int, feature string",
        )
        self._dense = len(top_features)
        indexed_df = _with_terms(df, feature_cols, slots, "slot")
        log_odds = lit(intercept).alias("log_odds")
        self.rows = materialize(
            indexed_df.select(*df.columns, col("parameters").alias("slots"), log_odds)
        )
        weight = when(col("feature") == INTERCEPT, intercept).otherwise(0.0)
        initial_values = {"weight": weight, "gradient": lit(0.0), "direction": lit(0.0)}
        self.features = (
            counts.drop("n")
            .join(broadcast(slots), "feature", "left")
            .withColumns(initial_values)
        )

    def advance(self) -> float:
        """Run one iteration and return the largest absolute change in any row's log odds."""
        gradient_df = store(self._with_gradient())
        scaled_df = gradient_df.withColumn("scaled", self._preconditioned(gradient_df))
        descent, cross_term = scaled_df.selectExpr(
            "sum(gradient * scaled)", "sum(last_gradient * scaled)"
        ).first()
        beta = (
            max(0.0, (descent - cross_term) / self._last_descent)
            if self._last_descent
            else 0.0
        )
        direction_df = scaled_df.withColumn(
            "direction", beta * col("direction") - col("scaled")
        )

        rows = _with_terms(self.rows, self._names, direction_df, "direction")
        rows = store(rows.withColumn("move", _sum_of_parameters()).drop("parameters"))
        curvature, max_delta = rows.agg(
            F.sum(_curvature() * F.pow("move", 2)), F.max(F.abs("move"))
        ).first()
        penalty_expr = F.sum(_penalty() * F.pow("direction", 2))
        slope, penalty = direction_df.agg(
            expr("sum(gradient * direction)"), penalty_expr
        ).first()
        step = -slope / (curvature + penalty) if slope else 0.0
        step /= max(1.0, abs(step) * max_delta / _MAX_STEP_SIZE)

        self.rows = rows.withColumn(
            "log_odds", col("log_odds") + step * col("move")
        ).drop("move")
        updated_df = direction_df.withColumn(
            "weight", col("weight") + step * col("direction")
        )
        self.features = updated_df.select(self.features.columns)
        self._last_descent = descent
        return abs(step) * max_delta

    def _with_gradient(self) -> DataFrame:
        residual = col("n") * logistic(col("log_odds")) - col("ones")
        terms = self.rows.withColumn(
            "feature", explode(array_compact(array(*self._names)))
        )
        sums = terms.groupBy("feature").agg(
            F.sum(residual).alias("residual"), F.sum(_curvature()).alias("curvature")
        )
        joined = join_by_unique_key(
            self.features.withColumnRenamed("gradient", "last_gradient"),
            sums,
            "feature",
        )
        return joined.withColumn(
            "gradient", col("residual") + _penalty() * col("weight")
        )

    def _preconditioned(self, gradient_df: DataFrame) -> Column:
        hessian = np.zeros((self._dense, self._dense))
        gradient = np.zeros(self._dense)
        pairs = self.rows.withColumn("a", explode("slots")).withColumn(
            "b", explode("slots")
        )
        for a, b, curvature in (
            pairs.groupBy("a", "b").agg(F.sum(_curvature())).collect()
        ):
            hessian[a, b] = curvature
        for slot, grad, penalty in (
            gradient_df.dropna(subset="slot")
            .select("slot", "gradient", _penalty())
            .collect()
        ):
            gradient[slot] = grad
            hessian[slot, slot] += penalty
        solution = constant_array(np.linalg.solve(hessian, gradient).tolist(), "double")
        return coalesce(
            solution[col("slot")], col("gradient") / (col("curvature") + _penalty())
        )


def _features(columns: Sequence[str]) -> list[Column]:
    return [lit(INTERCEPT), *indicator_names(dict.fromkeys(columns))]


def _with_terms(
    df: DataFrame, feature_cols: list[Column], lookup_df: DataFrame, value_col: str
) -> DataFrame:
    """Apply ``with_parameters`` to ``_features``. The first feature is the constant intercept, so it needs no join."""
    intercept = lookup_df.filter(col("feature") == INTERCEPT).first()[value_col]
    joined = with_parameters(
        df,
        feature_cols[1:],
        Lookup(lookup_df.select("feature", value_col), ["feature"], stored=True),
        value_col,
    )
    return joined.withColumn("parameters", array_prepend("parameters", intercept))


def _sum_of_parameters() -> Column:
    return aggregate("parameters", lit(0.0), lambda acc, x: acc + x)


def _curvature() -> Column:
    return col("n") * logistic(col("log_odds")) * logistic(-col("log_odds"))


def _penalty() -> Column:
    return (col("feature") != INTERCEPT).cast("double")
