"""Tests that lookup joins return the same rows with and without broadcasting."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from riskloom.operators import joins
from riskloom.operators.counting import count_rows
from tests.support import get_final_plan, collect_sorted_rows, settings, table


def test_string_length_counts_towards_broadcast_limit(spark):
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: "1000"}):
        assert joins.fits_broadcast(table(spark, [("short",), (None,)], "note string"))
        assert not joins.fits_broadcast(table(spark, [("long" * 300,)], "note string"))
        assert not joins.fits_broadcast(spark.range(100))


@pytest.mark.parametrize(
    ("limit", "strategy"), [("1000", "BroadcastHashJoin"), ("0", "SortMergeJoin")]
)
def test_lookup_join_is_null_safe(spark, limit, strategy):
    df = table(
        spark, [("a", 1), (None, 2), ("", 3), ("b", None)], "key string, amount int"
    )
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: limit}):
        lookup = joins.Lookup(
            table(spark, [("a", "letter"), (None, "none")], "key string, kind string"),
            ["key"],
        )
    expected = [(None, 2, "none"), ("", 3, None), ("a", 1, "letter"), ("b", None, None)]
    assert collect_sorted_rows(lookup.join(df)) == expected
    assert collect_sorted_rows(lookup.join_some(df, col("amount") < 3)) == expected
    assert strategy in get_final_plan(lookup.join(df))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot", [0, None])
def test_hot_key_is_split_across_partitions_when_lookup_exceeds_broadcast_limit(
    spark, hot
):
    skewed_key = when(col("id") % 3 == 0, lit(hot)).otherwise(col("id"))
    df = spark.range(60_000, numPartitions=8).withColumn("key", skewed_key)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.lookup_join(df, count_rows(df, "key"), ["key"])
        partition_counts = count_rows(
            joined_df.withColumn("task", spark_partition_id()), "task"
        ).collect()
    assert max(row.n for row in partition_counts) < 60_000 / 5
    assert collect_sorted_rows(joined_df.groupBy("n").count()) == [
        (1, 40_000),
        (20_000, 20_000),
    ]


@pytest.mark.parametrize("limit", ["1000", "0"])
def test_deduplicating_only_matched_keys_equals_full_deduplication(spark, limit):
    df = table(spark, [(1,), (1,), (2,), (None,), (None,)], "key int")
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: limit}):
        duplicate_keys = joins.Lookup(
            table(spark, [(1,), (None,)], "key bigint"), ["key"]
        )
    assert collect_sorted_rows(
        duplicate_keys.rework(df, lambda matched_df: matched_df.distinct())
    ) == [(None,), (1,), (2,)]
    assert collect_sorted_rows(duplicate_keys.join(df, "left_anti")) == [(2,)]


def test_join_by_unique_key_never_broadcasts(spark):
    assert "Broadcast" not in get_final_plan(
        joins.join_by_unique_key(spark.range(9), spark.range(3), "id")
    )


def test_joining_empty_global_stats_returns_nulls(spark):
    empty_stats_df = table(spark, [], "total int")
    assert collect_sorted_rows(
        joins.join_group_stats(spark.range(2), empty_stats_df, ())
    ) == [(0, None), (1, None)]


def test_join_summaries_suffixes_only_conflicting_columns(spark):
    joined_df = joins.join_summaries(
        {
            "old": table(spark, [(1, 10), (2, 20)], "band int, n int"),
            "new": table(spark, [(1, 11, 0.5)], "band int, n int, rate double"),
            "goal": table(spark, [(1, 12)], "band int, n int"),
        },
        ["band"],
    )
    assert [row.asDict() for row in joined_df.collect()] == [
        dict(band=1, n_old=10, n_new=11, rate=0.5, n_goal=12)
    ]


@pytest.mark.parametrize(("words", "most_passed"), [(2**20, 600), (2, 10_001)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    keys = [(None,), *[(key,) for key in range(-5000, 5000)]]
    bloom_filter = joins.BloomFilter(table(spark, keys[::20], "key int"), ["key"])
    df = table(spark, keys, "key bigint")
    candidates = collect_sorted_rows(bloom_filter.likely(df))
    assert set(keys[::20]) <= set(candidates) and len(candidates) <= most_passed
    assert (
        collect_sorted_rows(bloom_filter.likely(df).union(bloom_filter.unlisted(df)))
        == keys
    )
