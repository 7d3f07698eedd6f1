"""Source table inventory and snapshot backups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.backups import back_up_once
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import (
    TableSourceLike,
    as_source,
    load_all_tables,
    read_table,
)


def table_inventory(
    spark: SparkSession, tables: TableSourceLike, views: Sequence[str] = ()
) -> DataFrame:
    """Report the size or load error of every source table and of the named ``views``."""
    return load_all_tables(spark, as_source(spark, tables), also=views).report()


def snapshot_table(
    spark: SparkSession,
    tables: TableSourceLike,
    output: str | None = None,
    name: str = "contacts_raw",
) -> DataFrame:
    """Write a verified Parquet snapshot of a table, as a backup or to avoid repeated database reads.

    The snapshot keeps the table name, so ``output`` can be used in place of the source. It is never overwritten:
    a rerun fails unless the table still has the same rows.
    """
    return back_up_once(
        read_table(spark, tables, name), OutputStore(spark, output).table(name)
    )
