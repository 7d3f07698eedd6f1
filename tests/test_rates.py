"""Tests for percent change between adjacent bins and from a control group, using worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from riskloom.operators import rates
from tests.support import collect_sorted_rows, table


def changes_from_first(spark, values: list[float]) -> list[float | None]:
    groups_df = table(spark, list(enumerate(values)), "group int, figure double")
    return [
        row[-1]
        for row in collect_sorted_rows(
            rates.add_change_from_control(
                groups_df, col("group") == 0, {"change": "figure"}
            )
        )
    ]


@pytest.mark.parametrize(
    ("figures", "expected"),
    [
        ([1868.09, 1359.35, 877.98, 783.29], [0, -27.23, -53.00, -58.07]),
        ([0.92, 1.37, 5.27, 2.79], [0, 48.91, 472.83, 203.26]),
        ([0.0, 1.0], [None, None]),
    ],
    ids=["balances", "default rates", "control of zero"],
)
def test_percent_change_from_control_group(spark, figures, expected):
    assert changes_from_first(spark, figures) == pytest.approx(expected, abs=0.005)


def test_empty_bin_is_forward_filled_and_percent_increase_from_zero_is_null(spark):
    bins_df = table(
        spark, list(enumerate([2.0, None, 4.0, 0.0, 0.0, 5.0])), "bin int, rate double"
    )
    changes_df = rates.add_change_from_previous(bins_df, "rate", "bin", "change")
    assert [row[-1] for row in collect_sorted_rows(changes_df)] == [
        0,
        0,
        100,
        -100,
        0,
        None,
    ]
