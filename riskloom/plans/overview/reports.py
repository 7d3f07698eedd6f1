"""Summary statistics, category shares and box plot statistics for the cleaned contacts table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from riskloom.operators.counting import with_unit_counts, level_shares, roll_up
from riskloom.operators.frames import complete_combinations
from riskloom.operators.quantiles import (
    compute_box_plot_stats,
    compute_approx_quartiles,
    summarize,
)
from riskloom.runtime import materialize
from riskloom.schemas import (
    DEMOGRAPHIC_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    PRODUCT_COLUMNS,
)
from riskloom.sources.tables import TableSourceLike, read_table

POPULATIONS = ("all", "defaulters", "others")
# Flag columns to group by in each measure's box plots.
BOX_PLOT_GROUPINGS = {"balance": ("in_default",), "age": PRODUCT_COLUMNS}


def describe_by_default(
    counts: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute summary statistics from a frequency table for each measure and each of ``POPULATIONS``."""
    unpivoted = counts.unpivot(
        ["in_default", "n"], list(measures), "column_name", "value"
    )
    value_counts = materialize(roll_up(unpivoted, "column_name", "value", "in_default"))
    populations = expr(
        "explode(array('all', if(in_default = 1, 'defaulters', 'others')))"
    )
    levels = {"column_name": measures, "population": POPULATIONS}
    return complete_combinations(
        summarize(
            value_counts.withColumn("population", populations), "value", list(levels)
        ),
        levels,
    )


def compute_box_plots(counts: DataFrame, *measures: str) -> DataFrame:
    """Compute box plot statistics from a frequency table, grouping each measure by its ``BOX_PLOT_GROUPINGS``."""

    def unpivot_flag_counts(measure: str) -> DataFrame:
        flags = list(BOX_PLOT_GROUPINGS[measure])
        unpivoted = roll_up(counts, measure, *flags).unpivot(
            [measure, "n"], flags, "split_by", "flag"
        )
        return unpivoted.withColumnRenamed(measure, "value").withColumn(
            "measure", lit(measure)
        )

    value_counts = materialize(
        reduce(DataFrame.unionByName, map(unpivot_flag_counts, measures))
    )
    return compute_box_plot_stats(
        value_counts, "value", ["measure", "split_by", "flag"]
    )


def first_contacts(
    spark: SparkSession, tables: TableSourceLike, count: int = 5
) -> DataFrame:
    """Return the contacts with the lowest ids as a deterministic preview of the table."""
    return read_table(spark, tables, "contacts").orderBy("id").limit(count)


def describe_numeric(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles per measure, overall and by default status."""
    return describe_by_default(with_unit_counts(read_table(spark, tables, "contacts")))


def category_shares(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Compute the customer count and percentage for each level of the flag and demographic columns."""
    return level_shares(
        with_unit_counts(read_table(spark, tables, "contacts")),
        [*FLAG_COLUMNS, *DEMOGRAPHIC_COLUMNS],
    )


def box_statistics(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Compute box plot statistics for balance by default status and for age by each product flag."""
    return compute_box_plots(
        with_unit_counts(read_table(spark, tables, "contacts")), *BOX_PLOT_GROUPINGS
    )


def approx_group_quartiles(
    spark: SparkSession, tables: TableSourceLike, rank_error: float = 0.002
) -> DataFrame:
    """Estimate balance quartiles and outlier fences by job, marital status and education in a single pass."""
    contacts = read_table(spark, tables, "contacts").dropna(
        subset=list(DEMOGRAPHIC_COLUMNS)
    )
    return compute_approx_quartiles(
        contacts, "balance", DEMOGRAPHIC_COLUMNS, rank_error
    )
