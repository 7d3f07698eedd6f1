"""Tests for row numbers, running totals and quantiles across many range partitions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id

from riskloom.operators import ordering, quantiles
from riskloom.operators.counting import count_rows
from riskloom.operators.distributions import automatic_bin_count
from tests.samples import INT_MAX, INT_MIN
from tests.support import assert_same_rows, collect_sorted_rows, table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: about half the rows share a group key and half share a value. One group key is null."""
    rng = random.Random(3)
    rows = [
        (
            key,
            rng.choice(["hot"] * 3 + [None, "", f"rare {key}"]),
            rng.choice([0, rng.randint(-99, 99)]),
        )
        for key in rng.sample(range(10_000), 600)
    ]
    return table(spark, rows, "id bigint, team string, value int")


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_match_window_function(skewed, by):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*by)
    expected_df = skewed.withColumns(
        {
            "place": row_number().over(window.orderBy(*order_by)).cast("bigint"),
            "place_total": count("*").over(window),
        }
    )
    assert_same_rows(ordering.add_row_numbers(skewed, order_by, by=by), expected_df)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_window_function(skewed, by):
    window = Window.partitionBy(*by)
    expected_df = skewed.withColumns(
        {
            "sum": F.sum("value").over(window.orderBy("value", "id")),
            "sum_total": F.sum("value").over(window),
        }
    )
    assert_same_rows(
        ordering.add_running_totals(skewed, ["value", "id"], {"sum": "value"}, by),
        expected_df,
    )


def test_identical_rows_are_numbered_across_multiple_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=8).select(
        (col("id") * 0).alias("value")
    )
    numbered_df = ordering.add_row_numbers(duplicates_df, ["value"]).withColumn(
        "task", spark_partition_id()
    )
    assert sorted(row.place for row in numbered_df.collect()) == list(range(1, 4001))
    assert max(row.n for row in count_rows(numbered_df, "task").collect()) <= 1000


def test_tied_values_get_same_rank(spark):
    ranked_df = ordering.rank_descending(
        table(spark, [(5,), (9,), (5,), (1,)], "n bigint"), "n"
    )
    assert collect_sorted_rows(ranked_df) == [(1, 4), (5, 2), (5, 2), (9, 1)]


def test_newest_per_key_treats_null_version_as_oldest_and_keeps_entire_row(spark):
    versions = [(1, None, 9, "old"), (1, 5, 1, "tied"), (1, 5, 2, None)]
    df = table(spark, versions, "id int, at int, no int, note string")
    assert collect_sorted_rows(ordering.newest_per_key(df, ["id"], ["at", "no"])) == [
        (1, 5, 2, None)
    ]


def test_top_group_breaks_ties_by_lowest_key(spark):
    df = table(
        spark, [(None, 9), (2, 3), (1, 2), (1, 4), (0, 1)], "team int, score int"
    )
    assert collect_sorted_rows(ordering.get_top_group_rows(df, "team", "score")) == [
        (1, 2, 3.0),
        (1, 4, 3.0),
    ]


def summarize_values(spark, values, data_type="int", **options):
    counts_df = count_rows(
        table(spark, [(value,) for value in values], f"x {data_type}"), "x"
    )
    return quantiles.summarize(counts_df, "x", **options).first()


@pytest.mark.parametrize("data_type", ["int", "bigint", "double"])
def test_quantiles_use_linear_interpolation(spark, data_type):
    summary = summarize_values(
        spark,
        [10, None, 1, 4, 2],
        data_type,
        quantiles={"a": 0.25, "b": 0.33, "c": 0.5, "d": 1},
    )
    assert (summary.n, summary.a, summary.b, summary.c, summary.d) == pytest.approx(
        (4, 1.75, 1.99, 3.0, 10)
    )


def test_quantile_at_integer_rank_is_exact(spark):
    assert (
        summarize_values(
            spark, [i * 1000 for i in range(101)], quantiles={"cut": 0.57}
        ).cut
        == 57_000
    )


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.integers(-5, 5) | st.integers(INT_MIN, INT_MAX), min_size=2, max_size=60
    )
)
def test_summary_statistics_match_numpy(spark, values):
    summary = summarize_values(spark, values)
    expected = (
        len(values),
        np.mean(values),
        np.std(values, ddof=1),
        *np.percentile(values, [0, 25, 50, 75, 100]),
    )
    assert tuple(summary) == pytest.approx(expected, rel=1e-12)


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    inliers = [122] * 3 + [550] * 3 + [1708] * 3
    balances_df = table(
        spark,
        [(value,) for value in [-2258, -2257, *inliers, 4087, 4088, None]],
        "x int",
    )
    assert quantiles.compute_distribution_stats(
        count_rows(balances_df, "x"), "x"
    ).fence_cuts == (-2257, 122, 550, 1708, 4087)
    assert [
        value
        for (value,) in collect_sorted_rows(quantiles.remove_outliers(balances_df, "x"))
    ] == [-2257, *inliers, 4087]


@pytest.mark.parametrize("size", [3, 50, 1000, 30_000])
def test_automatic_bin_count_is_max_of_sturges_and_freedman_diaconis(size):
    values = np.random.default_rng(size).lognormal(6, 1, size)
    minimum, q1, q2, q3, maximum = np.percentile(values, [0, 25, 50, 75, 100]).tolist()
    expected = max(
        len(np.histogram_bin_edges(values, rule)) - 1 for rule in ("sturges", "fd")
    )
    assert (
        automatic_bin_count(
            quantiles.DistributionStats(size, minimum, None, q1, q2, q3, None, maximum)
        )
        == expected
    )


def test_integer_bin_count_is_not_rounded_up_by_floating_point_error():
    assert (
        automatic_bin_count(
            quantiles.DistributionStats(27_000, 0, None, 10.0, 12.0, 15.0, None, 100)
        )
        == 300
    )
    assert (
        automatic_bin_count(
            quantiles.DistributionStats(2**29, 0, None, 5.0, 5.0, 5.0, None, 100)
        )
        == 30
    )
