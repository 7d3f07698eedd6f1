"""Write-audit-publish updates: a published table changes only when its data quality checks pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from riskloom.operators.frames import literal_rows
from riskloom.operators.imputation import FillPlan
from riskloom.plans.cleaning.recipes import MARITAL_MODE
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import TableSourceLike, read_table

_ATTEMPT_SCHEMA = "attempt int, rows_changed bigint, nulls_left bigint, published boolean, visible_rows bigint, visible_nulls bigint"


def publish_checked(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Try two marital status imputations, publishing each only if no nulls remain, and return a log of the attempts.

    The first imputes the mode for the customer's job. The second also fills any remaining nulls with "unknown".
    Readers see the previous version until an attempt passes, and that version stays available for rollback.
    The raw table is published as is only if ``output`` has no version yet, so a rerun never reverts an audited change.
    """
    outputs = OutputStore(spark, output, resume=True)
    _, null_count = _count_rows_and_nulls(
        outputs.stage("contacts_raw", lambda: read_table(spark, tables, "contacts_raw"))
    )
    table = outputs.table("contacts_raw")
    attempts = []
    for attempt_number, impute in enumerate(
        [_impute_marital_by_job, _impute_marital_with_fallback], start=1
    ):
        audit = table.publish_if_sound(
            impute(table.read()), {"marital_known": col("marital").isNotNull()}
        )
        remaining_nulls = audit.violations["marital_known"]
        imputed_count = null_count - remaining_nulls
        row_count, null_count = _count_rows_and_nulls(table.read())
        attempts.append(
            (
                attempt_number,
                imputed_count,
                remaining_nulls,
                audit.passed,
                row_count,
                null_count,
            )
        )
    return literal_rows(spark, attempts, _ATTEMPT_SCHEMA)


def _impute_marital_by_job(contacts: DataFrame) -> DataFrame:
    return FillPlan(contacts, [MARITAL_MODE]).apply()


def _impute_marital_with_fallback(contacts: DataFrame) -> DataFrame:
    return _impute_marital_by_job(contacts).fillna({"marital": "unknown"})


def _count_rows_and_nulls(contacts: DataFrame) -> tuple[int, int]:
    return tuple(contacts.agg(count("*"), count_if(col("marital").isNull())).first())
