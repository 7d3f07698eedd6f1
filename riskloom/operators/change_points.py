"""Least-squares change point detection on an ordered signal, using binary segmentation.

The gain of a change point is computed from prefix sums, so one distributed running total is enough to score
every candidate. See Truong, Oudre and Vayatis, "Selective review of offline change point detection
methods", Signal Processing 167 (2020).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    rint,
    shiftright,
    struct,
)
from pyspark.sql.types import IntegralType

from riskloom.functions.binning import band_number
from riskloom.functions.statistics import EXACT_INTEGER, split_gain
from riskloom.operators.ordering import add_running_totals
from riskloom.runtime import store

# Fractional values are summed in fixed point (integer multiples of 1e-12), so sums don't depend on partitioning.
_FRACTION_UNITS = 10**12
# The low and high bits of a value are summed separately. For probabilities, both sums then fit in 64 bits
# for trillions of rows, and the much slower decimal arithmetic is needed only to score candidates.
_LOW_BITS = 20


class Signal:
    """A signal made up of the non-null ``columns`` of a DataFrame, sorted by the unique key ``order``.

    A change point may follow any multiple of ``jump`` rows that leaves at least ``min_size`` rows of its segment
    on each side. ``rows`` is the input with a 1-based row number in ``place``.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        order: Sequence[str],
        jump: int = 5,
        min_size: int = 2,
    ):
        self._df = df
        self._order = struct(*order)
        self._min_size = min_size
        self._units = {
            name: (
                1
                if isinstance(df.schema[name].dataType, IntegralType)
                else _FRACTION_UNITS
            )
            for name in columns
        }
        increments = {"place": lit(1)}
        for name, scale in self._units.items():
            scaled = (col(name) if scale == 1 else rint(col(name) * scale)).cast(
                "bigint"
            )
            increments[f"_high_{name}"] = shiftright(scaled, _LOW_BITS)
            increments[f"_low_{name}"] = scaled.bitwiseAND(2**_LOW_BITS - 1)
        cumulative_df = add_running_totals(df, order, increments)
        self.rows = cumulative_df.select(*df.columns, "place")

        # A position in the signal is a struct holding the count and sums of all preceding rows.
        self._origin = self._position(
            {name: lit(0).cast("bigint") for name in increments}
        )
        current_pos = self._position(
            {name: col(name) - increment for name, increment in increments.items()}
        )
        end_pos = self._position({name: col(f"{name}_total") for name in increments})
        self._jumps = cumulative_df.filter((col("place") - 1) % jump == 0).select(
            *df.columns, current_pos.alias("_here"), end_pos.alias("_end")
        )

    def best_breaks(self, signals: Mapping[str, Sequence[str]]) -> DataFrame:
        """Return the best single change point for each named set of columns, with the first row after it.

        Ties go to the later change point. Signals that are too short to split are omitted.
        """
        input_cols = self._df.columns
        rows_before = col("_here.rows").alias("rows_before")
        agg_exprs = [
            F.max(
                struct(
                    self._gain(columns).alias("gain"),
                    rows_before,
                    lit(name).alias("signal"),
                    *input_cols,
                )
            )
            for name, columns in signals.items()
        ]
        candidates = self._candidates(self._jumps.withColumn("_start", self._origin))
        change_points = candidates.agg(
            array_compact(array(*agg_exprs)).alias("best")
        ).select(inline("best"))
        return change_points.select("signal", "rows_before", "gain", *input_cols)

    def segmented(self, columns: Sequence[str], breaks: int) -> DataFrame:
        """Add ``segment_no`` by greedily splitting at the best change point of any segment, up to ``breaks`` times."""
        positions = store(self._jumps)
        scored = struct(
            self._gain(columns),
            col("_here").alias("position"),
            self._order.alias("first_row"),
        )
        splits: list[Row] = []
        for _ in range(breaks):
            bounds = array(
                self._origin,
                *[_struct_literal(split.position) for split in splits],
                "_end",
            )
            segment = band_number(
                "_here.rows", [split.position.rows for split in splits]
            )
            candidates = self._candidates(
                positions.withColumns(
                    {"_start": bounds[segment - 1], "_end": bounds[segment]}
                )
            )
            best_split = candidates.agg(F.max(scored)).first()[0]
            if best_split is None:
                break
            splits = sorted(
                [*splits, best_split], key=lambda split: split.position.rows
            )
        return self._df.withColumn(
            "segment_no",
            band_number(
                self._order, [_struct_literal(split.first_row) for split in splits]
            ),
        )

    def _position(self, sums: Mapping[str, Column]) -> Column:
        combined_sums = [
            (
                sums[f"_high_{name}"].cast(EXACT_INTEGER) * 2**_LOW_BITS
                + sums[f"_low_{name}"]
            ).alias(f"sum_{name}")
            for name in self._units
        ]
        return struct(sums["place"].alias("rows"), *combined_sums)

    def _candidates(self, positions: DataFrame) -> DataFrame:
        """Filter to the positions where their segment, from ``_start`` to ``_end``, can be split."""
        n_left, n_segment = _segment_sums("rows")
        return positions.filter(
            n_left.between(self._min_size, n_segment - self._min_size)
        )

    def _gain(self, columns: Sequence[str]) -> Column:
        n_left, n_segment = _segment_sums("rows")
        gains = []
        for name in columns:
            left_sum, segment_sum = _segment_sums(f"sum_{name}")
            gains.append(
                split_gain(n_left, left_sum, n_segment, segment_sum)
                / float(self._units[name] ** 2)
            )
        return reduce(add, gains)


def _segment_sums(field: str) -> tuple[Column, Column]:
    """Return the total of ``field`` over the segment's rows before the current row, and over the whole segment."""
    start = col("_start")[field]
    return col("_here")[field] - start, col("_end")[field] - start


def _struct_literal(row: Row) -> Column:
    return struct(*[lit(value).alias(name) for name, value in row.asDict().items()])
