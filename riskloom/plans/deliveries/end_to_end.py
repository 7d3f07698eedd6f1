"""Resumable end-to-end pipelines from a raw delivery to published reports.

Each stage is published atomically. A rerun with the same ``output`` skips completed stages and runs the
rest. An ``output`` created for a different delivery or recipe is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.balances.analysis import BalanceAnalysis
from riskloom.plans.balances.studies import (
    get_band_report_builders,
    get_odds_report_builders,
)
from riskloom.plans.cleaning.jobs import CleaningPipeline
from riskloom.plans.cleaning.recipes import get_recipe
from riskloom.plans.customers.analysis import CustomerValueAnalysis
from riskloom.plans.customers.demographics import get_demographic_report_builders
from riskloom.plans.customers.value import get_value_report_builders
from riskloom.plans.modelling.analysis import BalanceModels
from riskloom.plans.modelling.studies import (
    get_forest_report_builders,
    get_threshold_report_builders,
)
from riskloom.plans.products.analysis import ProductAnalysis
from riskloom.plans.products.reports import (
    get_control_report_builders,
    get_segment_report_builders,
)
from riskloom.schemas import FINANCE_COLUMNS
from riskloom.sources.backups import back_up_once
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import TableSourceLike, read_table


def delivery_to_risk_report(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Back up, audit and clean a delivery, then report its default rates and odds by balance quartile."""
    raw = read_table(spark, tables, "contacts_raw", exact=True)
    outputs = OutputStore(spark, output, resume=True)
    balance_analysis = BalanceAnalysis(_publish_clean_table(raw, "dedup", outputs))
    return outputs.stage(
        "risk_report",
        lambda: balance_analysis.quartile_odds().drop("odds_excess_pct", "odds_step"),
    )


def full_delivery_run(
    spark: SparkSession,
    tables: TableSourceLike,
    output: str | None = None,
    recipe: str = "dedup",
) -> DataFrame:
    """Clean a delivery and publish all risk, model and customer reports.

    Returns a manifest of the published outputs with their row and column counts.
    """
    raw = read_table(spark, tables, "contacts_raw", exact=True)
    outputs = OutputStore(spark, output, resume=True)
    contacts = _publish_clean_table(raw, recipe, outputs).select(*FINANCE_COLUMNS)
    product_analysis = ProductAnalysis(contacts)
    models = BalanceModels(contacts)
    return outputs.publish(
        get_forest_report_builders(models),
        get_threshold_report_builders(models),
        get_value_report_builders(CustomerValueAnalysis(contacts)),
        get_odds_report_builders(models),
        get_band_report_builders(contacts, models.balances),
        get_segment_report_builders(contacts, product_analysis),
        get_control_report_builders(contacts, product_analysis),
        get_demographic_report_builders(contacts),
    ).contents()


def _publish_clean_table(
    raw: DataFrame, recipe_name: str, outputs: OutputStore
) -> DataFrame:
    recipe = get_recipe(recipe_name)
    outputs.reserve_for(f"recipe={recipe_name}")
    return CleaningPipeline(
        back_up_once(raw, outputs.table("backup")), recipe, outputs
    ).run()
