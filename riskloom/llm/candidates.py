"""Candidate generation: group shingle sets so that every similar pair shares a group and few other pairs do.

Two similar sets must share several shingles in their *prefixes*, roughly the rarest fifth of each set. Small
(*light*) sets find these by enumerating subsets and large (*heavy*) sets by scanning posting lists, as in Deng, Tao
and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (SIGMOD 2018). Each group is identified by one of
its sets, the *hub*.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sort_array,
    struct,
)

from riskloom.llm.shingles import FIRST_FREQUENT, HASH_MASK
from riskloom.operators.joins import lookup_join
from riskloom.runtime import store

# Sets of this size or larger have too many subsets to enumerate, so they are always heavy.
MAX_BOUNDARY = 512
# Posting lists up to this length are scanned. A longer list puts all its sets in one group instead.
SCANNED_LIST = 32
# A prefix contains this many of the shingles shared with any similar set, provided the overlap is that large.
_PREFIX_OVERLAP = 5
# A heavy set can therefore skip this many of its longest lists and still share two others with each similar set.
_MAX_SKIPPED_LISTS = 3
# Cost of comparing two sets in a group, relative to shuffling one posting.
_COMPARISON_COST = 0.02


class SizeClass(NamedTuple):
    """The number of ``sets`` of one ``size``, and their candidate counts when matched by shingle and by subset."""

    size: int
    sets: int
    met_by_shingle: float
    met_by_subset: float


def prefix_length(
    sizes: np.ndarray, threshold_pct: int, shared: int = _PREFIX_OVERLAP
) -> np.ndarray:
    """Return the prefix length that covers the first ``shared`` shingles a set has in common with any similar set."""
    min_overlap = -(-sizes * threshold_pct // 100)
    return np.minimum(sizes - min_overlap + shared, sizes)


def choose_size_boundary(classes: Sequence[SizeClass], threshold_pct: int) -> int:
    """Return the lowest-cost minimum size for heavy sets. Light sets that could match a heavy set incur both costs."""
    sizes, set_counts, shingle_candidates, subset_candidates = (
        np.array(classes, float).reshape(-1, 4).T
    )
    light_prefix_len = prefix_length(sizes, threshold_pct, shared=2)
    light_costs = (
        set_counts * light_prefix_len * (light_prefix_len - 1) / 2
        + _COMPARISON_COST * subset_candidates
    )
    heavy_costs = (
        set_counts * prefix_length(sizes, threshold_pct)
        + _COMPARISON_COST * shingle_candidates
    )

    def estimate_cost(boundary: int) -> float:
        return (
            light_costs[sizes < boundary].sum()
            + heavy_costs[100 * sizes >= threshold_pct * boundary].sum()
        )

    return min(range(1, MAX_BOUNDARY + 1), key=estimate_cost)


def find_candidate_groups(
    sets_df: DataFrame, boundary: int, threshold_pct: int
) -> DataFrame:
    """Return the sorted ``hubs`` of each ``node`` in at least one group, given its ``n_shingles`` and ``prefix``."""
    size = col("n_shingles")
    # A set that can match on a single shingle may share no subset with its match, so it is also treated as heavy.
    heavy_df = sets_df.filter(
        (100 * size >= threshold_pct * boundary)
        | (_min_overlap(size, threshold_pct) < 2)
    )
    postings_df = store(
        _filter_shared_lists(
            heavy_df.select("node", "n_shingles", explode("prefix").alias("list"))
        )
    )
    membership_dfs = [
        _filter_shared_lists(
            _build_subset_index(sets_df.filter(size < boundary), threshold_pct)
        ),
        _scan_lists(postings_df.filter(col("length") <= SCANNED_LIST), threshold_pct),
        _drop_longest_lists(
            postings_df.filter(col("length") > SCANNED_LIST), threshold_pct
        ),
    ]
    distinct_df = reduce(
        DataFrame.union, [df.select("node", "hub") for df in membership_dfs]
    ).distinct()
    return distinct_df.groupBy("node").agg(
        sort_array(collect_list("hub")).alias("hubs")
    )


def _min_overlap(size: Column, threshold_pct: int) -> Column:
    return ceil(size * threshold_pct / 100)


def _skipped_list_count(size: Column, threshold_pct: int) -> Column:
    return least(lit(_MAX_SKIPPED_LISTS), _min_overlap(size, threshold_pct) - 1)


def _build_subset_index(light_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Emit a ``list`` key for each pair of shingles in a set's prefix. The key preserves the rarer shingle's rank."""
    size = col("n_shingles")
    prefix_len = (size - _min_overlap(size, threshold_pct) + 2).cast("int")
    prefixes_df = light_df.withColumn("prefix", F.slice("prefix", 1, prefix_len))
    subsets_sql = f"""flatten(transform(prefix, (rarer, place) ->
        transform(slice(prefix, place + 2, size(prefix)), other -> rarer ^ (xxhash64(other) & {HASH_MASK}))))"""
    return prefixes_df.select("node", explode(F.expr(subsets_sql)).alias("list"))


def _filter_shared_lists(df: DataFrame) -> DataFrame:
    """Keep postings from lists with at least two sets, adding the list's ``length`` and its lowest node as ``hub``.

    Only frequent shingles can be hot keys. To avoid skew, their lists use an aggregation and a lookup join rather
    than a window, which would send each whole list to a single task.
    """
    aggs = {"hub": F.min("node"), "length": count("*")}
    rare_df = df.filter(col("list") < FIRST_FREQUENT)
    frequent_df = df.filter(col("list") >= FIRST_FREQUENT)
    rare_df = rare_df.withColumns(
        {name: expr.over(Window.partitionBy("list")) for name, expr in aggs.items()}
    )
    stats_df = frequent_df.groupBy("list").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return rare_df.unionByName(
        lookup_join(frequent_df, stats_df, ["list"], "inner")
    ).filter("length > 1")


def _scan_lists(postings_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Count the lists each set shares with each lower-id set, and group it with those that could still be similar.

    A pair's overlap is at most that count plus the skipped lists and the larger set's shingles beyond its prefix.
    """
    list_members = collect_list(
        struct(col("node").alias("lower"), col("n_shingles").alias("lower_size"))
    )
    with_members_df = postings_df.withColumn(
        "holders", list_members.over(Window.partitionBy("list"))
    )
    min_size = least("n_shingles", "lower_size")
    max_size = greatest("n_shingles", "lower_size")
    pairs_df = with_members_df.select("node", "n_shingles", inline("holders"))
    pairs_df = pairs_df.filter("lower < node").filter(
        100 * min_size >= threshold_pct * max_size
    )
    suffix_len = greatest(
        _min_overlap(max_size, threshold_pct) - _PREFIX_OVERLAP, lit(0)
    )
    max_overlap = (
        col("count") + _skipped_list_count(max_size, threshold_pct) + suffix_len
    )
    pair_counts_df = pairs_df.groupBy(
        "node", "n_shingles", "lower", "lower_size"
    ).count()
    candidates_df = pair_counts_df.filter(
        100 * max_overlap >= threshold_pct * (min_size + max_size - max_overlap)
    )
    with_hub_df = candidates_df.withColumn(
        "hub", F.min("lower").over(Window.partitionBy("node"))
    )
    return with_hub_df.select(explode(array("node", "lower")).alias("node"), "hub")


def _drop_longest_lists(postings_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Drop each set's longest lists. If two sets share more lists than either skips, both keep the shortest of them."""
    length_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("length"), "list")
    )
    ranked_df = postings_df.withColumn("place", length_rank)
    return ranked_df.filter(
        col("place") > _skipped_list_count(col("n_shingles"), threshold_pct)
    )
