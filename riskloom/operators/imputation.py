"""Null imputation using per-group statistics.

Chaining rules, so that each sees the results of earlier ones, would normally scan the table twice per rule.
Since a rule depends only on the few columns it references, the whole chain is evaluated on a frequency table
of those columns. The input is scanned twice in total: once for the counts and once to apply the imputed values.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    floor,
    inline,
    lit,
    struct,
    when,
)

from riskloom.functions.ratios import total, weighted_mean
from riskloom.functions.text import normalize_text
from riskloom.operators.counting import group_mode, roll_up, materialize_counts
from riskloom.operators.joins import Lookup, lookup_join
from riskloom.operators.quantiles import MEDIAN, summarize
from riskloom.runtime import materialize
from riskloom.schemas import get_string_columns

PROPOSED = "proposed"


def mode(counts: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return each group's most frequent value as its fill value, choosing the lowest on a tie."""
    return group_mode(counts, value, by).select(*by, col("mode").alias(PROPOSED))


def floored_median(counts: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return the floor of each group's median as its fill value."""
    return summarize(counts, value, by, MEDIAN).select(
        *by, floor("median").alias(PROPOSED)
    )


def rounded_mean(counts: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return each group's mean as its fill value, rounded to the nearest integer (half away from zero)."""
    return counts.groupBy(*by).agg(F.round(weighted_mean(value)).alias(PROPOSED))


@dataclass(frozen=True)
class Fill:
    """A rule that imputes nulls in ``target`` with a ``statistic`` computed per ``by`` group.

    All non-null values contribute, including blanks. A row stays null if any of its ``by`` values is null or its
    group has no observed values. With ``loose``, strings in ``by`` match ignoring case and surrounding spaces.
    """

    target: str
    statistic: Callable[[DataFrame, str, Sequence[str]], DataFrame]
    by: tuple[str, ...]
    loose: bool = False

    @property
    def rule(self) -> str:
        """A human-readable description of the rule, for reports."""
        return f"{self.statistic.__name__.replace('_', ' ')} by {', '.join(self.by)}"

    @property
    def keys(self) -> list[str]:
        return [f"{name}_key" for name in self.by]

    def keyed(self, df: DataFrame) -> DataFrame:
        """Add the join ``keys``: the ``by`` columns, with strings normalized if ``loose`` is set."""
        cols_to_normalize = get_string_columns(df.schema) if self.loose else ()
        key_exprs = [
            normalize_text(name) if name in cols_to_normalize else col(name)
            for name in self.by
        ]
        return df.withColumns(dict(zip(self.keys, key_exprs, strict=True)))

    def learn(self, counts: DataFrame) -> DataFrame:
        """Compute the ``proposed`` fill value for each ``keys`` group with observed values in a frequency table."""
        observed_df = self.keyed(counts.dropna(subset=[self.target, *self.by]))
        fill_values_df = self.statistic(observed_df, self.target, self.keys)
        return fill_values_df.withColumn(
            PROPOSED, col(PROPOSED).cast(counts.schema[self.target].dataType)
        )

    def apply(self, df: DataFrame, fill_values: Lookup) -> DataFrame:
        """Impute a batch or streaming DataFrame from precomputed fill values."""
        imputed_df = fill_values.join(self.keyed(df)).withColumn(
            self.target, coalesce(self.target, PROPOSED)
        )
        return imputed_df.select(*df.columns)


def required_columns(fills: Sequence[Fill]) -> list[str]:
    """Return the distinct columns that the rules read or write."""
    return list(
        dict.fromkeys(name for fill in fills for name in (fill.target, *fill.by))
    )


def has_missing_target(fills: Sequence[Fill]) -> Column:
    """Return a predicate that is true where any rule's target column is null."""
    return reduce(or_, [col(fill.target).isNull() for fill in fills])


class FillPlan:
    """Fill values computed for a table from a sequence of rules, ready to preview, summarize or apply.

    When ``chained``, later rules treat imputed values as observed, both in statistics and as grouping keys.
    Repeating a target with fewer ``by`` columns then retries the remaining nulls on coarser groups. Otherwise each
    rule sees the original table. ``counts`` is an optional frequency table of ``df`` covering the required columns.
    """

    def __init__(
        self,
        df: DataFrame,
        fills: Sequence[Fill],
        *,
        chained: bool = True,
        counts: DataFrame | None = None,
    ):
        self._df = df
        self._steps = {
            f"_step_{step_no}": fill for step_no, fill in enumerate(fills, start=1)
        }
        self._has_gap = has_missing_target(fills)

        required_cols = required_columns(fills)
        value_counts = (
            materialize_counts(df, *required_cols)
            if counts is None
            else materialize(roll_up(counts, *required_cols))
        )
        complete_df = value_counts.filter(~self._has_gap)
        incomplete_df = value_counts.filter(self._has_gap).withColumn(
            "_stored", struct(*required_cols)
        )
        for step, fill in self._steps.items():
            source_counts = (
                complete_df.unionByName(incomplete_df.select(*value_counts.columns))
                if chained
                else value_counts
            )
            # The step column is null if the target is already set. Otherwise it wraps the (possibly null) fill value.
            step_result = when(col(fill.target).isNull(), struct(PROPOSED))
            joined_df = lookup_join(
                fill.keyed(incomplete_df), fill.learn(source_counts), fill.keys
            )
            incomplete_df = joined_df.select(
                *incomplete_df.columns, step_result.alias(step)
            )
            if chained:
                incomplete_df = materialize(
                    incomplete_df.withColumn(
                        fill.target, coalesce(fill.target, _proposed_value(step))
                    )
                )
        self._answers = Lookup(
            incomplete_df.select("_stored.*", col("n").alias("_rows"), *self._steps),
            required_cols,
            stored=chained,
        )

    def on(self, df: DataFrame) -> FillPlan:
        """Return a copy of the plan that reuses its fill values on a subset or frequency table of the input."""
        plan = copy.copy(self)
        plan._df = df
        return plan

    def preview(self) -> DataFrame:
        """Return one row per imputation attempt: the original row, the step and the ``proposed`` value as a string."""
        attempts = [
            when(
                col(step).isNotNull(),
                struct(
                    *metadata_cols, _proposed_value(step).cast("string").alias(PROPOSED)
                ),
            )
            for step, metadata_cols in self._headings().items()
        ]
        incomplete_df = self._answers.join(self._df.filter(self._has_gap))
        return incomplete_df.select(
            *self._df.columns, inline(array_compact(array(*attempts)))
        )

    def summary(self) -> DataFrame:
        """Return one row per step, counting imputed rows (``rows_changed``) and remaining nulls (``nulls_left``)."""
        step_summaries = [
            struct(
                *metadata_cols,
                total("_rows", _proposed_value(step).isNotNull()).alias("rows_changed"),
                total(
                    "_rows", col(step).isNotNull() & _proposed_value(step).isNull()
                ).alias("nulls_left"),
            )
            for step, metadata_cols in self._headings().items()
        ]
        return self._answers.table.agg(array(*step_summaries).alias("steps")).select(
            inline("steps")
        )

    def apply(self) -> DataFrame:
        """Return the table with nulls imputed. No rows are added or dropped, and non-null values are unchanged."""
        imputed_cols = {
            fill.target: self._filled(fill.target) for fill in self._steps.values()
        }
        return (
            self._answers.join_some(self._df, self._has_gap)
            .withColumns(imputed_cols)
            .select(*self._df.columns)
        )

    def trace(self, target: str) -> DataFrame:
        """Return the rows where ``target`` was null, with the imputed value and the ``step_no`` that supplied it."""
        step_numbers = [
            when(_proposed_value(step).isNotNull(), step_no)
            for step_no, (step, fill) in enumerate(self._steps.items(), start=1)
            if fill.target == target
        ]
        incomplete_df = self._answers.join(self._df.filter(col(target).isNull()))
        traced_df = incomplete_df.withColumns(
            {target: self._filled(target), "step_no": coalesce(*step_numbers)}
        )
        return traced_df.select(*self._df.columns, "step_no")

    def _filled(self, target: str) -> Column:
        return coalesce(
            target,
            *[
                _proposed_value(step)
                for step, fill in self._steps.items()
                if fill.target == target
            ],
        )

    def _headings(self) -> dict[str, list[Column]]:
        return {
            step: [
                lit(step_no).alias("step_no"),
                lit(fill.target).alias("column_name"),
                lit(fill.rule).alias("rule"),
            ]
            for step_no, (step, fill) in enumerate(self._steps.items(), start=1)
        }


def _proposed_value(step: str) -> Column:
    return col(step)[PROPOSED]
