"""Next-best-offer recommendations based on demographic propensity models."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from riskloom.models.propensity import fit_propensity
from riskloom.operators.counting import materialize_counts
from riskloom.operators.frames import literal_rows
from riskloom.operators.joins import lookup_join
from riskloom.plans.terms import age_group_number
from riskloom.runtime import run_concurrently
from riskloom.schemas import DEMOGRAPHIC_COLUMNS, PRODUCT_COLUMNS
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import TableSourceLike, read_table

_PROFILE_COLUMNS = (*DEMOGRAPHIC_COLUMNS, "age_no")
_PROPENSITY_COLUMNS = {product: f"{product}_propensity" for product in PRODUCT_COLUMNS}


def product_offer_list(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Score each customer's propensity for the three products and recommend the top one they don't hold.

    Propensities come from a logistic regression on job, marital status, education and age group, with a ridge
    penalty that shrinks rare levels towards the average. Also publishes each product's per-level coefficients and
    convergence status.
    """
    contacts = read_table(spark, tables, "contacts").withColumn(
        "age_no", age_group_number(right_closed=True)
    )
    counts = materialize_counts(contacts, *_PROFILE_COLUMNS, *PRODUCT_COLUMNS)
    fit_tasks = [
        partial(fit_propensity, counts, product, _PROFILE_COLUMNS)
        for product in PRODUCT_COLUMNS
    ]
    models = dict(zip(PRODUCT_COLUMNS, run_concurrently(spark, fit_tasks), strict=True))

    def build_offers() -> DataFrame:
        profiles = counts.select(*_PROFILE_COLUMNS).distinct()
        for product, model in models.items():
            profiles = model.predict(profiles, _PROPENSITY_COLUMNS[product])
        return lookup_join(contacts, profiles, _PROFILE_COLUMNS).select(
            "id", *_PROPENSITY_COLUMNS.values(), _next_best_offer_expr().alias("offer")
        )

    def build_weights() -> DataFrame:
        product_weights = [
            model.weights.select(lit(product).alias("product"), "*")
            for product, model in models.items()
        ]
        return reduce(DataFrame.union, product_weights)

    def build_convergence_summary() -> DataFrame:
        rows = [
            (product, model.converged, model.rounds)
            for product, model in models.items()
        ]
        return literal_rows(
            spark, rows, "product string, converged boolean, rounds int"
        )

    builders = {
        "product_offer_list": build_offers,
        "propensity_weights": build_weights,
        "propensity_fits": build_convergence_summary,
    }
    return OutputStore(spark, output).publish(builders).read("product_offer_list")


def _next_best_offer_expr() -> Column:
    """Select the highest-propensity product not held, or null if all are. Ties follow ``PRODUCT_COLUMNS`` order."""
    candidates = {
        product: when(col(product) == 0, col(name))
        for product, name in _PROPENSITY_COLUMNS.items()
    }
    max_propensity = greatest(*candidates.values())
    return coalesce(
        *[
            when(propensity == max_propensity, product)
            for product, propensity in candidates.items()
        ]
    )
