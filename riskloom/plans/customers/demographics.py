"""Product take-up by demographic group, and demographic encodings for reports and models."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, when

from riskloom.functions.binning import band_label
from riskloom.operators.counting import with_unit_counts, count_rows
from riskloom.operators.encoding import attach_labels, attach_slots, dummy_slots
from riskloom.operators.frames import literal_rows
from riskloom.operators.ordering import add_row_numbers, rank_descending
from riskloom.operators.rates import (
    Outcome,
    compute_outcome_rates,
    compute_take_up_rates,
)
from riskloom.plans.overview.reports import compute_box_plots
from riskloom.plans.terms import (
    AGE_EDGES,
    AGE_GROUPS,
    BASELINES,
    age_group_number,
    products_held,
)
from riskloom.schemas import CUSTOMER_COLUMNS, DEMOGRAPHIC_COLUMNS, PRODUCT_COLUMNS
from riskloom.sources.outputs import OutputBuilders, OutputStore
from riskloom.sources.tables import TableSourceLike, read_table

MULTI_PRODUCT_OUTCOME = Outcome("holds_several", "n_multi", "multi_pct")


def get_demographic_report_builders(customers: DataFrame) -> OutputBuilders:
    """Return the output builders for ``demographic_report``."""

    def build_take_up_rates() -> DataFrame:
        rates = compute_take_up_rates(
            _with_age_group(customers),
            ["age_group", *DEMOGRAPHIC_COLUMNS],
            PRODUCT_COLUMNS,
        )
        age_group_rows = [("age_group", group) for group in AGE_GROUPS]
        age_groups = literal_rows(
            customers.sparkSession, age_group_rows, "dimension string, level string"
        )
        return rates.join(age_groups, age_groups.columns, "full").fillna({"n": 0})

    return {
        "demographic_report": build_take_up_rates,
        "age_boxes": lambda: compute_box_plots(with_unit_counts(customers), "age"),
    }


def demographic_report(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Report deposit, mortgage and loan take-up by age group, job, marital status and education.

    Also publishes box plot statistics of age for holders and non-holders of each product.
    """
    customers = read_table(spark, tables, "contacts").select(*CUSTOMER_COLUMNS)
    return (
        OutputStore(spark, output)
        .publish(get_demographic_report_builders(customers))
        .read("demographic_report")
    )


def multi_product_profiles(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Rank combinations of age group, education and job by the number of customers with two or more products."""
    group_cols = ["age_group", "education", "job"]
    customers = _with_age_group(read_table(spark, tables, "contacts")).dropna(
        subset=group_cols
    )
    counts = count_rows(
        customers,
        *group_cols,
        (products_held() >= 2).cast("int").alias(MULTI_PRODUCT_OUTCOME.flag),
    )
    return rank_descending(
        compute_outcome_rates(counts, MULTI_PRODUCT_OUTCOME, group_cols).filter(
            col("n_multi") > 0
        ),
        "n_multi",
    )


def age_rank_in_group(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Rank customers by age within each job and marital status, flagging the rows that determine the median."""
    group_cols = ["job", "marital"]
    customers_with_age = (
        read_table(spark, tables, "contacts")
        .filter(col("age").isNotNull())
        .select("id", "age", *group_cols)
    )
    rank = col("age_rank")
    group_size = col("age_rank_total")
    is_median_row = F.abs(rank * 2 - group_size - 1) <= 1
    return add_row_numbers(
        customers_with_age, ["age", "id"], "age_rank", by=group_cols
    ).select(
        "id",
        "age",
        rank,
        group_size.alias("group_size"),
        is_median_row.alias("is_middle"),
    )


def relabel_levels(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Map each customer's demographics to display labels and number the rows by business-defined education rank."""
    contacts = read_table(spark, tables, "contacts")
    labels = read_table(spark, tables, "level_labels")
    labelled = attach_labels(contacts, labels, DEMOGRAPHIC_COLUMNS).select(
        "id", *[f"{name}_label" for name in DEMOGRAPHIC_COLUMNS], "education_rank"
    )
    return add_row_numbers(labelled, [asc_nulls_last("education_rank"), "id"]).drop(
        "place_total"
    )


def customer_dummies(
    spark: SparkSession, tables: TableSourceLike, output: str | None = None
) -> DataFrame:
    """Encode age group, job, marital status and education as sparse dummy variables.

    Each demographic is stored as the index of its active dummy, or null for the baseline level. The full
    index mapping is published as ``dummy_slots``.
    """
    contacts = read_table(spark, tables, "contacts")
    non_baseline_age_groups = [
        f"{low}-{high - 1}" for low, high in pairwise(AGE_EDGES[1:])
    ]
    slots = dummy_slots(contacts, BASELINES, first_slot=len(non_baseline_age_groups))
    age_slots = literal_rows(
        spark,
        [(slot, "age", label) for slot, label in enumerate(non_baseline_age_groups)],
        slots.schema,
    )
    age_group = age_group_number(right_closed=False)
    encoded = attach_slots(contacts, slots, DEMOGRAPHIC_COLUMNS).select(
        "id",
        when(age_group > 1, age_group - 2).alias("age_slot"),
        *[f"{name}_slot" for name in DEMOGRAPHIC_COLUMNS],
        lit(len(non_baseline_age_groups) + slots.count()).alias("n_slots"),
    )
    builders = {
        "customer_dummies": lambda: encoded,
        "dummy_slots": lambda: age_slots.unionByName(slots),
    }
    return OutputStore(spark, output).publish(builders).read("customer_dummies")


def _with_age_group(customers: DataFrame) -> DataFrame:
    return customers.withColumn(
        "age_group", band_label(age_group_number(right_closed=True), AGE_GROUPS)
    )
