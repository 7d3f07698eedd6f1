"""Deposit conversion by call duration, channel and weekday, and chi-square screening of categorical attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from riskloom.functions.dates import calendar_date
from riskloom.functions.text import normalize_text
from riskloom.operators.counting import (
    count_rows,
    crosstab,
    stack_levels,
    materialize_counts,
)
from riskloom.operators.frames import complete_combinations
from riskloom.operators.quantiles import compute_distribution_stats
from riskloom.operators.rates import (
    band_rates,
    add_change_from_control,
    compare_odds,
    compute_outcome_rates,
)
from riskloom.operators.significance import chi_square_test, add_expected_counts
from riskloom.plans.terms import CONVERSION_OUTCOME
from riskloom.runtime import materialize
from riskloom.schemas import DEMOGRAPHIC_COLUMNS
from riskloom.sources.tables import TableSourceLike, read_table

SCREENED_ATTRIBUTES = (
    *DEMOGRAPHIC_COLUMNS,
    "housing",
    "loan",
    "contact",
    "contact_month",
    "poutcome",
)
SCREENED_OUTCOMES = ("in_default", "deposit")


def conversion_by_duration(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return the conversion rate per call duration quartile, with the odds ratio to the previous quartile."""
    counts = materialize_counts(
        read_table(spark, tables, "contacts"), "duration", "deposit"
    )
    bands = band_rates(
        counts,
        CONVERSION_OUTCOME,
        "duration",
        compute_distribution_stats(counts, "duration").quartile_cuts,
    )
    odds_ratio = col("odds_ratio_to_previous").alias("odds_ratio_to_shorter")
    return compare_odds(bands, CONVERSION_OUTCOME).select(
        "band_no",
        "min_duration",
        "max_duration",
        "n",
        "deposits",
        "conversion_pct",
        odds_ratio,
    )


def conversion_by_channel(
    spark: SparkSession, tables: TableSourceLike, control: str = "cellular"
) -> DataFrame:
    """Return the conversion rate per contact channel, with the percent change from the ``control`` channel."""
    counts = count_rows(
        read_table(spark, tables, "contacts").dropna(subset="contact"),
        "contact",
        "deposit",
    )
    channel_rates = compute_outcome_rates(
        counts, CONVERSION_OUTCOME, [normalize_text("contact").alias("channel")]
    )
    return add_change_from_control(
        channel_rates, col("channel") == control, {"change_pct": "conversion_pct"}
    )


def conversion_by_weekday(
    spark: SparkSession, tables: TableSourceLike, year: int = 2024
) -> DataFrame:
    """Return the conversion rate per weekday, where 1 is Monday and 0 means a missing or invalid date.

    The table has no year column, so the caller supplies the campaign year.
    """
    counts = count_rows(
        read_table(spark, tables, "contacts"), "contact_month", "contact_day", "deposit"
    )
    weekday = F.weekday(calendar_date(year, "contact_month", "contact_day")) + 1
    return compute_outcome_rates(
        counts, CONVERSION_OUTCOME, [zeroifnull(weekday).alias("weekday_no")]
    )


def attribute_chi_square_screen(
    spark: SparkSession, tables: TableSourceLike
) -> DataFrame:
    """Run a chi-square test of each categorical attribute against the default and deposit outcomes."""
    contacts = read_table(spark, tables, "contacts")
    stacked = stack_levels(
        contacts, SCREENED_ATTRIBUTES, SCREENED_OUTCOMES, "attribute"
    ).dropna(subset="level")
    counts = count_rows(stacked, *stacked.columns).unpivot(
        ["attribute", "level", "n"], list(SCREENED_OUTCOMES), "outcome", "flag"
    )
    test_grid = {"attribute": SCREENED_ATTRIBUTES, "outcome": SCREENED_OUTCOMES}
    flag_values = {"no": 0, "yes": 1}
    observed = materialize(crosstab(counts, [*test_grid, "level"], "flag", flag_values))
    results = chi_square_test(
        add_expected_counts(observed, list(flag_values), list(test_grid)),
        list(flag_values),
        list(test_grid),
    )
    return complete_combinations(
        results, test_grid, {"chi_square": 0.0, "dof": 0, "p_value": 1.0}
    )
