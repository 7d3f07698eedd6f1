"""Tests that physical plans avoid unnecessary scans, shuffles and broadcasts."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from riskloom.operators import joins
from riskloom.operators.duplicates import DuplicateRows, match_known_records
from riskloom.operators.imputation import FillPlan
from riskloom.plans.balances.distribution import trim_balance_outliers
from riskloom.plans.cleaning.jobs import clean_dedup
from riskloom.plans.cleaning.recipes import BACKOFF
from riskloom.plans.customers.demographics import age_rank_in_group, relabel_levels
from riskloom.plans.deliveries.merging import merge_deliveries
from riskloom.plans.quality import reports as quality
from riskloom.plans.scores.reports import cumulative_gains, probability_by_bin
from riskloom.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    max_exchange_rows,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def tables(spark, table_sets):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield table_sets["small"]


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange (\w+)", plan)


def test_outlier_filters_are_pushed_down_to_scan(spark, tables):
    plan = get_final_plan(trim_balance_outliers(spark, tables))
    assert re.search(
        r"PushedFilters: .*GreaterThan\w*\(balance.*LessThan\w*\(balance", plan
    )
    assert find_shuffles(plan) == []


def test_unused_columns_are_pruned(spark, tables):
    assert "ReadSchema: struct<balance:int,probability:double>" in get_final_plan(
        probability_by_bin(spark, tables)
    )


@pytest.mark.parametrize(
    "audit",
    [
        quality.column_profile,
        quality.approx_column_profile,
        quality.missing_cells,
        quality.raw_level_counts,
    ],
)
def test_audit_of_all_columns_uses_single_scan(spark, tables, audit):
    assert get_final_plan(audit(spark, tables)).count("FileScan") == 1


def test_imputation_uses_single_scan_without_shuffle(spark, tables):
    plan = get_final_plan(
        FillPlan(read_table(spark, tables, "contacts_raw"), BACKOFF.fills).apply()
    )
    assert (plan.count("FileScan"), find_shuffles(plan)) == (1, [])


def test_deduplication_does_not_shuffle_unique_rows(spark, tables):
    plan = get_final_plan(
        DuplicateRows(read_table(spark, tables, "contacts_raw"), "id").removed()
    )
    assert re.findall(r"LeftAnti|LeftSemi|\bExchange", plan) == ["LeftAnti"]


@pytest.mark.usefixtures("as_if_large")
def test_removing_and_listing_duplicates_share_one_full_table_shuffle(spark, tables):
    raw_df = read_table(spark, tables, "contacts_raw")
    with patch.object(
        joins, "_salted_join", wraps=joins._salted_join
    ) as salted_join_spy:
        clean_dedup(spark, tables)
    row_counts = [
        call.args[0].count()
        for call in salted_join_spy.call_args_list
        if "id" in call.args[0].columns
    ]
    assert [count for count in row_counts if count > raw_df.count() / 2] == [
        raw_df.count()
    ]


@pytest.mark.usefixtures("as_if_large")
def test_record_matching_does_not_shuffle_full_unmatched_rows(spark):
    known_df = spark.range(2000).selectExpr("id", "string(id) AS note")
    incoming_df = spark.range(1998, 4000).selectExpr(
        "id + id % 2 AS id", "string(id) AS note"
    )
    with patch.object(
        joins, "_salted_join", wraps=joins._salted_join
    ) as salted_join_spy:
        matched_df = match_known_records(incoming_df, known_df, "id")
    assert collect_sorted_rows(matched_df) == [
        (1998, 1, 1998, True),
        (2000, 1, 1999, False),
    ]
    assert all(call.args[0].count() < 50 for call in salted_join_spy.call_args_list)
    assert max_exchange_rows(matched_df) < 50


@pytest.mark.usefixtures("as_if_large")
def test_merge_does_not_shuffle_unchanged_rows(spark, tables, tmp_path):
    merged_df = merge_deliveries(spark, tables, str(tmp_path), rewrite_after=100)
    plan = get_final_plan(merged_df)
    anti_join_match = re.search(
        r"SortMergeJoin .*LeftAnti((?s:.*?))FileScan (.*)", plan
    )
    assert (
        "Exchange" not in plan[: anti_join_match.end(1)]
        and "Bucketed: true" in anti_join_match[2]
    )
    assert_matches_sql(merged_df, merge_deliveries, tables)


@pytest.mark.parametrize(
    "report", [cumulative_gains, relabel_levels, age_rank_in_group]
)
def test_only_aggregates_are_shuffled_to_single_partition(spark, tables, report):
    plan = get_final_plan(report(spark, tables))
    assert all(
        "HashAggregate" in child
        for child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    )
