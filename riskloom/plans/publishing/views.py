"""Persistent views and exports of the cleaned contacts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.balances.analysis import BalanceAnalysis
from riskloom.schemas import CUSTOMER_COLUMNS, FINANCE_COLUMNS
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import FolderSource, TableSourceLike, read_table

_DEFAULT_LABEL_EXPR = (
    "CASE in_default WHEN 1 THEN 'yes' WHEN 0 THEN 'no' END AS credit_default"
)
VIEWS = {
    "finance": [
        _DEFAULT_LABEL_EXPR if name == "in_default" else name
        for name in FINANCE_COLUMNS
    ],
    "customers": CUSTOMER_COLUMNS,
}


def finance_view(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Save the ``finance`` and ``customers`` view definitions to ``output`` and load ``finance`` by name.

    The views are not materialized and only reference the contacts table. Later jobs can load them from that
    directory like tables and always see the current data.
    """
    view_source = FolderSource(spark, OutputStore(spark, output).folder)
    for name, columns in VIEWS.items():
        view_source.store_view(name, columns, tables, "contacts")
    return view_source.load("finance")


def export_enriched_csv(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Export the credit columns with log balance, bands and bin to CSV, and return the data read back from it."""
    balances = BalanceAnalysis(read_table(spark, tables, "contacts"))
    return OutputStore(spark, output).stage(
        "enriched_contacts.csv", balances.enriched_rows
    )
