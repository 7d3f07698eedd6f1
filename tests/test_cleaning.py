"""Tests for data quality audits, deduplication and imputation on handwritten rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from riskloom.operators import audits, duplicates
from riskloom.operators.imputation import (
    Fill,
    FillPlan,
    floored_median,
    mode,
    rounded_mean,
)
from riskloom.operators.joins import BROADCAST_LIMIT_SETTING
from riskloom.plans.cleaning import previews, recipes
from riskloom.sources.tables import read_table
from tests.samples import raw_contact, write_tables
from tests.support import assert_same_rows, collect_sorted_rows, settings, table


def filled(spark, statistic, rows, data_type, **options):
    """Impute ``value`` grouped by ``team`` and return the last row's value."""
    df = table(
        spark,
        [(key, *row) for key, row in enumerate(rows)],
        f"id int, team string, value {data_type}",
    )
    return collect_sorted_rows(
        FillPlan(df, [Fill("value", statistic, ("team",), **options)]).apply()
    )[-1][-1]


def test_mode_breaks_ties_by_lowest_value(spark):
    assert (
        filled(spark, mode, [("a", "single"), ("a", "married"), ("a", None)], "string")
        == "married"
    )


def test_mode_includes_empty_strings(spark):
    assert (
        filled(spark, mode, [("a", ""), ("a", ""), ("a", "x"), ("a", None)], "string")
        == ""
    )


def test_median_is_floored_and_mean_is_rounded(spark):
    ages = [("a", 30), ("a", 31), ("a", None)]
    assert filled(spark, floored_median, ages, "int") == 30
    assert filled(spark, rounded_mean, ages, "int") == 31


@pytest.mark.parametrize(
    "rows",
    [[(None, 5), (None, None)], [("a", 5), ("b", None)], [("a", 5), (" A", None)]],
)
def test_imputation_skips_null_keys_and_all_null_groups(spark, rows):
    assert filled(spark, mode, rows, "int") is None


def test_normalized_keys_ignore_case_and_surrounding_spaces(spark):
    assert filled(spark, mode, [("a", 5), (" A", None)], "int", loose=True) == 5


def test_age_imputation_requires_null_marital_status_to_be_imputed_first(
    spark, tmp_path
):
    raw_rows = [raw_contact(1), raw_contact(2, age=None, marital=None)]
    raw_df = read_table(
        spark, write_tables(tmp_path, contacts_raw=raw_rows), "contacts_raw"
    )
    assert (
        FillPlan(raw_df, recipes.BASIC.fills).apply().filter("id = 2").first().age == 40
    )
    assert (
        FillPlan(raw_df, recipes.DEDUP.fills).apply().filter("id = 2").first().age
        is None
    )


def test_fallback_imputation_includes_previously_imputed_values(spark, tmp_path):
    answers = [
        ("primary", "yes"),
        ("primary", None),
        ("primary", None),
        ("secondary", "no"),
        ("secondary", "no"),
    ]
    raw_rows = [
        raw_contact(key, education=education, housing=housing)
        for key, (education, housing) in enumerate([*answers, ("tertiary", None)])
    ]
    tables = write_tables(
        tmp_path, contacts_raw=[*raw_rows, raw_contact(9, job=None, housing=None)]
    )
    trace_df = previews.housing_backoff_trace(spark, tables)
    assert collect_sorted_rows(trace_df) == [
        (1, "yes", 1),
        (2, "yes", 1),
        (5, "yes", 2),
        (9, None, None),
    ]
    steps_df = previews.fill_step_counts(spark, tables).select(
        "step_no", "rows_changed", "nulls_left"
    )
    assert collect_sorted_rows(steps_df) == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 2, 2),
        (5, 1, 1),
        (6, 0, 0),
    ]


def test_imputation_plan_matches_rules_applied_sequentially(spark, table_sets, request):
    raw_df = read_table(spark, table_sets["odd"], "contacts_raw")
    expected_df, expected_counts = raw_df, []
    for rule in recipes.BACKOFF.fills:
        nulls_before = expected_df.filter(f"{rule.target} IS NULL").count()
        expected_df = FillPlan(expected_df, [rule]).apply().checkpoint()
        nulls_after = expected_df.filter(f"{rule.target} IS NULL").count()
        expected_counts.append((nulls_before - nulls_after, nulls_after))

    request.getfixturevalue("as_if_large")
    plan = FillPlan(raw_df, recipes.BACKOFF.fills)
    assert_same_rows(plan.apply(), expected_df)
    assert [row[-2:] for row in collect_sorted_rows(plan.summary())] == expected_counts
    assert plan.preview().count() == sum(map(sum, expected_counts))


def test_zero_is_not_missing_and_blank_is_not_null(spark):
    df = table(
        spark, [(1, 0, ""), (None, 5, " ")], "id int, balance int, education string"
    )
    assert collect_sorted_rows(audits.find_missing_values(df, "id")) == [
        (None, "id", "absent"),
        (1, "education", "blank"),
    ]
    profile_df = audits.profile_columns(df).select("column_name", "n_null", "n_blank")
    assert collect_sorted_rows(profile_df) == [
        ("balance", 0, 0),
        ("education", 0, 1),
        ("id", 1, 0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_lowest_id_and_treats_nulls_as_equal(spark):
    rows = [
        (7, 30, None),
        (3, 30, None),
        (None, 30, None),
        (7, 30, None),
        (9, 31, None),
    ]
    df = table(spark, rows, "id int, age int, job string")
    dedup = duplicates.DuplicateRows(df, "id")
    assert collect_sorted_rows(dedup.removed()) == [(3, 30, None), (9, 31, None)]
    assert collect_sorted_rows(dedup.surplus()) == [(None, 4, 3), (7, 2, 3), (7, 3, 3)]
    assert collect_sorted_rows(duplicates.find_key_violations(df, "id")) == [
        (None, "absent", 1, 1),
        (7, "repeated", 2, 1),
    ]


@pytest.mark.parametrize("limit", ["1000", "0"])
def test_rows_set_apart_includes_deduplicated_and_unique_rows(spark, limit):
    duplicate_rows = [
        (7, 30, "a"),
        (3, 30, "a"),
        (None, 30, "a"),
        (7, 30, "a"),
        (4, 50, None),
        (4, 50, None),
    ]
    unique_rows = [(None, 31, None), (7, 32, ""), (8, None, "a"), (9, 51, "a")]
    df = table(spark, duplicate_rows + unique_rows, "id int, age int, job string")
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        dedup = duplicates.DuplicateRows(df, "id", set_apart=col("age") < 40)
        assert collect_sorted_rows(dedup.rows_set_apart()) == [
            (None, 31, None),
            (3, 30, "a"),
            (7, 32, ""),
        ]
        assert set(collect_sorted_rows(dedup.removed())) == {
            (3, 30, "a"),
            (4, 50, None),
            *unique_rows,
        }
        assert dedup.surplus_count() == 4
        assert (
            duplicates.DuplicateRows(df.limit(0), "id", set_apart=col("age") < 40)
            .rows_set_apart()
            .isEmpty()
        )


@pytest.mark.usefixtures("as_if_large")
def test_hash_collisions_do_not_match(spark):
    known_df = table(
        spark, [(1, "a", None), (2, "a", None)], "id int, job string, note string"
    )
    incoming_df = table(
        spark,
        [(2, "a", None), (3, None, "a"), (None, "a", None)],
        "id int, job string, note string",
    )
    matched_df = duplicates.match_known_records(incoming_df, known_df, "id").select(
        "id", "n_matches", "known_id", "same_id"
    )
    assert collect_sorted_rows(matched_df) == [(None, 2, 1, False), (2, 2, 1, True)]
