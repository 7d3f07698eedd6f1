"""Tests for column expressions, focusing on boundary values and nulls."""

from __future__ import annotations

import math
from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from riskloom.functions import binning, dates, ratios, sampling, statistics, text
from riskloom.plans.terms import (
    AGE_EDGES,
    AGE_GROUPS,
    RISK_BINS,
    SIX_BANDS,
    segment_name,
    segment_number,
)
from tests.samples import INT_MAX, INT_MIN
from tests.support import close_to, evaluate, is_held_out, table


def test_yes_flag_matches_only_unpadded_yes(spark):
    values = ["yes", "YES", "no", "", None, " yes"]
    assert evaluate(spark, text.yes_flag("x"), values, "string") == [1, 1, 0, 0, 0, 0]


def test_only_ascii_spaces_count_as_padding(spark):
    values = [" a", "a ", " ", "a b", "a\t", "a ", "", None]
    assert (
        evaluate(spark, text.is_padded("x"), values, "string")
        == [True] * 3 + [False] * 5
    )
    assert evaluate(
        spark, text.normalize_text("x"), [" TÉCNICO  ", "A\t"], "string"
    ) == ["técnico", "a\t"]


def test_unmapped_values_are_preserved_by_recode_and_nulled_by_map(spark):
    mapping = {"a": "b", "b": "a"}
    values = ["a", "b", "c", None]
    assert evaluate(spark, text.recode_values("x", mapping), values, "string") == [
        "b",
        "a",
        "c",
        None,
    ]
    assert evaluate(spark, text.map_values("x", mapping), values, "string") == [
        "b",
        "a",
        None,
        None,
    ]


def test_boundary_value_falls_in_upper_band(spark):
    band = binning.band_label(
        binning.band_number("x", [-2257, 122, 550, 1708, 4087]), SIX_BANDS
    )
    actual = evaluate(spark, band, [-2258, -2257, 122, 4087, None], "int")
    assert actual == ["very_low", "low", "mid_low", "very_high", None]


@pytest.mark.parametrize("right_closed", [True, False])
def test_age_groups_match_pandas_cut(spark, right_closed):
    ages = list(range(15, 105))
    age_group = binning.band_label(
        binning.bin_number("x", AGE_EDGES, right_closed=right_closed), AGE_GROUPS
    )
    expected = pd.cut(ages, AGE_EDGES, labels=AGE_GROUPS, right=right_closed)
    assert evaluate(spark, age_group, ages, "int") == [
        None if pd.isna(label) else label for label in expected
    ]


def test_fixed_width_bins_are_right_closed(spark):
    balances = [-1700, -1699, -100, 0, 1, 500, 501, INT_MAX, None]
    assert (
        evaluate(spark, RISK_BINS.upper_edge("x"), balances, "int")
        == [None, -1600, -100, 0, 100, 500] + [None] * 3
    )


def test_fixed_width_bins_require_range_divisible_by_width():
    with pytest.raises(ValueError, match="can't be divided"):
        binning.FixedWidthBins(0, 250, 100)


def test_equal_width_bins_respect_closed_side(spark):
    values = [0, 5, 10, None]
    assert evaluate(
        spark,
        binning.EqualWidthBins(0, 10, 2, right_closed=True).number("x"),
        values,
        "int",
    ) == [1, 1, 2, None]
    assert evaluate(
        spark, binning.EqualWidthBins(0, 10, 2).number("x"), values, "int"
    ) == [1, 2, 2, None]


def test_equal_width_bins_are_exact_beyond_double_precision(spark):
    num_bins = 3 * 10**11 + 7
    values = [INT_MIN + 1, -1, 0, 715_827_882, INT_MAX - 1]
    actual = evaluate(
        spark,
        binning.EqualWidthBins(INT_MIN, INT_MAX, num_bins).number("x"),
        values,
        "int",
    )
    assert actual == [
        (value - INT_MIN) * num_bins // (INT_MAX - INT_MIN) + 1 for value in values
    ]


def test_log_values_on_bin_edges_fall_in_lower_bin(spark):
    bins = binning.EqualWidthBins(0.0, math.log(3**10), 10, right_closed=True)
    edge_values = [3**power - 1 for power in range(1, 11)]
    assert evaluate(
        spark, bins.number(binning.shifted_log("x", 0)), edge_values, "int"
    ) == list(range(1, 11))


@pytest.mark.parametrize("lowest", [-5, 5])
def test_shifted_log_offsets_by_absolute_value_of_minimum(spark, lowest):
    assert evaluate(spark, binning.shifted_log("x", lowest), [5], "int") == close_to(
        [math.log(11)]
    )


def test_division_by_zero_returns_null(spark):
    assert evaluate(spark, ratios.percent(lit(1), "x"), [0, 4, None], "int") == [
        None,
        25.0,
        None,
    ]
    assert evaluate(spark, ratios.odds(lit(4), "x"), [4, 6], "int") == [None, 2.0]


def test_percent_change_avoids_negative_zero(spark):
    assert (
        str(evaluate(spark, ratios.percent_change("x", "x"), [-3.0], "double"))
        == "[0.0]"
    )


def test_normal_tail_is_accurate_for_tiny_probabilities(spark):
    z_scores = [0.0, 1e-9, -1.0, 1.96, 8.5, -20.0, 37.0]
    actual = evaluate(spark, statistics.two_sided_normal_tail("x"), z_scores, "double")
    assert actual == close_to([math.erfc(abs(z) / math.sqrt(2)) for z in z_scores])
    assert evaluate(
        spark, statistics.two_sided_normal_tail("x"), [None, 1e6], "double"
    ) == [None, 0.0]


def test_invalid_dates_return_null(spark):
    days = [0, 29, 30, None, INT_MAX]
    leap_year_dates = evaluate(
        spark, dates.calendar_date(2024, lit(" FEB"), "x"), days, "int"
    )
    assert leap_year_dates == [None, date(2024, 2, 29), None, None, None]
    assert evaluate(spark, dates.calendar_date(2023, lit("feb"), "x"), [29], "int") == [
        None
    ]
    assert (
        evaluate(
            spark,
            dates.calendar_date(2024, "x", lit(1)),
            ["sept", "05", None],
            "string",
        )
        == [None] * 3
    )


def test_holdout_split_depends_only_on_key_and_seed(spark):
    keys = list(range(-5, 2000))
    held_out = evaluate(spark, sampling.is_held_out("x"), keys, "bigint")
    assert held_out == list(map(is_held_out, keys))
    assert sum(held_out) / len(keys) == pytest.approx(0.3, abs=0.03)
    assert (
        evaluate(spark, sampling.is_held_out("x", seed=7), keys, "bigint") != held_out
    )


def test_flags_that_are_not_zero_or_one_are_uncategorised(spark):
    flags_df = table(
        spark,
        [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (None, 1)],
        "housing tinyint, loan tinyint",
    )
    segments = [
        row.segment
        for row in flags_df.withColumn("segment_no", segment_number())
        .select(segment_name())
        .collect()
    ]
    assert segments == [
        "neither",
        "loan_only",
        "mortgage_only",
        "both",
        "uncategorised",
        "uncategorised",
    ]
