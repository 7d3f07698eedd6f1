"""Data quality checks for null, blank and padded values. Each scans the table once, regardless of column count."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from riskloom.functions import quoted
from riskloom.functions.text import is_padded, is_yes_or_no
from riskloom.operators.counting import roll_up
from riskloom.operators.frames import complete_combinations
from riskloom.schemas import get_string_columns

# 2^15 registers give a standard error of 0.6% in about 32 KB per column.
_SKETCH_BITS = 15
# Sketches are merged in two stages, so that no single task has to read a sketch from every task of a large scan.
_SKETCHES_PER_MERGE = 1000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and null, non-null and blank counts. Only strings can be blank."""
    string_cols = get_string_columns(df.schema)
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            count(name).alias("n_filled"),
            count_if(col(name) == "" if name in string_cols else lit(False)).alias(
                "n_blank"
            ),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return (
        df.agg(count("*").alias("n_rows"), array(*column_stats).alias("columns"))
        .select("n_rows", inline("columns"))
        .withColumn("n_null", col("n_rows") - col("n_filled"))
        .select(
            "column_name",
            "column_no",
            "data_type",
            "n_rows",
            "n_null",
            "n_filled",
            "n_blank",
        )
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""
    # Hash each value first, because the sketch ignores empty strings and supports only a few data types.
    sketch_exprs = [
        f"struct(count({name}) AS n, hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {_SKETCH_BITS}) AS sketch)"
        f" AS {name}"
        for name in map(quoted, df.columns)
    ]
    sketches = df.groupBy(expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}")).agg(
        *map(expr, sketch_exprs)
    )
    estimate = hll_sketch_estimate(hll_union_agg("part.sketch"))
    unpivoted = sketches.unpivot([], df.columns, "column_name", "part")
    column_stats = unpivoted.groupBy("column_name").agg(
        F.sum("part.n").alias("n_filled"), estimate.alias("n_distinct")
    )
    return complete_combinations(
        column_stats, {"column_name": df.columns}, {"n_filled": 0, "n_distinct": 0}
    )


def find_incomplete_rows(df: DataFrame) -> DataFrame:
    """Return rows containing a null or empty string, with the affected columns listed in ``missing_columns``."""
    missing_cols = [
        when(problem.isNotNull(), name)
        for name, problem in _classify_missing_values(df).items()
    ]
    return df.withColumn("missing_columns", concat_ws(",", *missing_cols)).filter(
        "missing_columns != ''"
    )


def find_missing_values(df: DataFrame, key: str) -> DataFrame:
    """Return one row per null (``absent``) or empty (``blank``) value, with its row key and column name."""
    return (
        df.withColumns({"_key": col(key), **_classify_missing_values(df)})
        .dropna(how="all", subset=df.columns)
        .unpivot("_key", df.columns, "column_name", "problem")
        .dropna(subset="problem")
        .withColumnRenamed("_key", key)
    )


def has_padding(df: DataFrame) -> Column:
    """Return a predicate that is true when any string column of ``df`` has a leading or trailing space."""
    return reduce(or_, map(is_padded, get_string_columns(df.schema)), lit(False))


def find_padded_rows(df: DataFrame) -> DataFrame:
    """Return rows containing leading or trailing spaces, with the affected columns listed in ``padded_columns``."""
    padded_cols = [
        when(is_padded(name), name) for name in get_string_columns(df.schema)
    ]
    return df.filter(has_padding(df)).withColumn(
        "padded_columns", concat_ws(",", *padded_cols)
    )


def count_flag_spellings(counts: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Count each combination of flags in a frequency table, marking it ``regular`` if all are a plain yes or no."""
    has_invalid_flag = reduce(or_, [~is_yes_or_no(flag) for flag in flags])
    return roll_up(counts, *flags).withColumn("regular", ~has_invalid_flag)


def _classify_missing_values(df: DataFrame) -> dict[str, Column]:
    """Return an expression per column: ``absent`` for a null, ``blank`` for an empty string, and otherwise null."""
    problems = {name: when(isnull(name), "absent") for name in df.columns}
    return problems | {
        name: problems[name].when(col(name) == "", "blank")
        for name in get_string_columns(df.schema)
    }
