"""Distributed row numbers, ranks and running totals that avoid single-partition bottlenecks.

An unpartitioned window runs in a single task, as does a window over a skewed group. These operators
range-partition the data instead, compute within each range, and add an offset from the preceding
ranges. Only the per-range totals pass through a window over the whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    expr,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ByteType, IntegerType, ShortType

from riskloom.functions import quoted
from riskloom.operators.counting import count_rows
from riskloom.operators.joins import lookup_join
from riskloom.runtime import materialize, get_shuffle_partitions, store

_RANGE_ID_COLUMN = "_range"


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str = "place",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``, and the group size as ``<output_col>_total``."""
    keys = [*by, _RANGE_ID_COLUMN]
    sorted_df = _range_partition(df, [*by, *order]).sortWithinPartitions(*by, *order)
    ranges_df = store(
        sorted_df.withColumns(
            {
                _RANGE_ID_COLUMN: spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    range_stats_df = ranges_df.groupBy(*keys).agg(
        expr("count(*) AS _rows"), expr("min(_serial) AS _first")
    )
    offsets_df = _compute_range_offsets(range_stats_df, ["_rows"], by)
    # Without grouping there is only one offset per range, so broadcasting is safe.
    joined_df = (
        lookup_join(ranges_df, offsets_df, keys)
        if by
        else ranges_df.join(broadcast(offsets_df), _RANGE_ID_COLUMN)
    )
    output_exprs = {
        output_col: expr("_rows_before + _serial - _first + 1"),
        f"{output_col}_total": col("_rows_total"),
    }
    return joined_df.withColumns(output_exprs).select(*df.columns, *output_exprs)


def add_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    measures: Mapping[str, Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's cumulative sum, including the current row, and its group total as ``<name>_total``.

    The measures must not be null.
    """
    ranges_df = store(
        _range_partition(df, [*by, *order]).withColumn(
            _RANGE_ID_COLUMN, spark_partition_id()
        )
    )
    # Hash partitioning would distribute so few range IDs unevenly across tasks.
    partitioned_df = ranges_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), _RANGE_ID_COLUMN
    )
    return _compute_cumulative_sums(ranges_df, partitioned_df, order, measures, by)


def add_running_counts(
    counts: DataFrame,
    value_col: str,
    measures: Mapping[str, Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals to a frequency table in ascending ``value_col`` order; see ``add_running_totals``.

    ``counts`` must have one row per group and non-null value.

    Integers of up to 32 bits need no sampling to find range boundaries. Using the signed square root of the
    value as its range ID gives fewer than 100,000 ranges with fewer than 100,000 distinct values in each.
    """
    if not isinstance(
        counts.schema[value_col].dataType, (ByteType, ShortType, IntegerType)
    ):
        return add_running_totals(counts, [value_col], measures, by)
    ranges_df = counts.withColumn(
        _RANGE_ID_COLUMN,
        expr(
            f"int(sign({quoted(value_col)}) * sqrt(abs(double({quoted(value_col)}))))"
        ),
    )
    return _compute_cumulative_sums(ranges_df, ranges_df, [value_col], measures, by)


def rank_descending(
    df: DataFrame, value_col: str, output_col: str = "place"
) -> DataFrame:
    """Rank rows by descending ``value_col``. As with SQL ``RANK``, ties share a rank and leave gaps."""
    df = materialize(df)
    value_counts = count_rows(df, col(value_col).alias("value"))
    cumulative_df = add_running_totals(value_counts, [desc("value")], {"reached": "n"})
    ranks_df = cumulative_df.select(
        col("value").alias(value_col), (col("reached") - col("n") + 1).alias(output_col)
    )
    return lookup_join(df, ranks_df, [value_col])


def newest_per_key(
    df: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version``. Nulls sort lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle. The columns named in
    ``also`` are instead computed by the given aggregates over all of the key's rows.
    """
    also = also or {}
    payload_cols = [name for name in df.columns if name not in key and name not in also]
    latest_record = max_by(struct(*payload_cols), struct(*version)).alias("_newest")
    latest_df = df.groupBy(*key).agg(
        latest_record, *[aggregate.alias(name) for name, aggregate in also.items()]
    )
    return latest_df.select(
        *[f"_newest.{name}" if name in payload_cols else name for name in df.columns]
    )


def get_top_group_rows(
    df: DataFrame, group_col: str, score_col: str, output_col: str = "group_mean"
) -> DataFrame:
    """Return all rows of the non-null group with the highest mean score, breaking ties by lowest group key."""
    means_df = (
        df.dropna(subset=group_col)
        .groupBy(group_col)
        .agg(avg(score_col).alias(output_col))
    )
    return df.join(
        broadcast(means_df.orderBy(desc(output_col), group_col).limit(1)), group_col
    )


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order``, using the source partition ID as a tiebreaker.

    Range boundaries come from a sample, so the caller must store the result before reading it twice.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .drop("_origin")
    )


def _compute_range_offsets(
    range_stats_df: DataFrame, sum_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Convert per-range sums to each range's offset (``<name>_before``) and group total (``<name>_total``)."""
    window = Window.partitionBy(*by).orderBy(_RANGE_ID_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        f"{name}_before": zeroifnull(F.sum(name).over(preceding_window))
        for name in sum_cols
    }
    totals = {f"{name}_total": F.sum(name).over(full_window) for name in sum_cols}
    return range_stats_df.withColumns(offsets | totals).drop(*sum_cols)


def _compute_cumulative_sums(
    ranges_df: DataFrame,
    partitioned_df: DataFrame,
    order: Sequence[Column | str],
    measures: Mapping[str, Column | str],
    by: Sequence[str],
) -> DataFrame:
    """Compute cumulative sums within each range of ``partitioned_df``, then add offsets from ``ranges_df``.

    Both DataFrames must contain the same rows.
    """
    # A struct group key makes the join null-safe and lets it reuse the window's partitioning.
    group_key = {"_group": struct(*by)} if by else {}
    keys = [_RANGE_ID_COLUMN, *group_key]
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    offsets_df = _compute_range_offsets(
        ranges_df.withColumns(group_key).groupBy(*keys).agg(*sums),
        list(measures),
        list(group_key),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = {
        name: F.sum(measure).over(running_window) for name, measure in measures.items()
    }
    # Without grouping, broadcast the one offset per range. Otherwise the range ID in the key splits skewed groups.
    joined_df = (
        partitioned_df.withColumns(group_key)
        .withColumns(partial_sums)
        .join(offsets_df.hint("merge" if by else "broadcast"), keys)
    )
    running_totals = {name: col(name) + col(f"{name}_before") for name in measures}
    return joined_df.withColumns(running_totals).drop(
        *keys, *[f"{name}_before" for name in measures]
    )
