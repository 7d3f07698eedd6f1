"""Banding and binning expressions with explicit left- or right-closed intervals."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    log,
    when,
)

from riskloom.functions import as_column

# A floating-point value within this fraction of a bin width from an edge is treated as lying on that edge.
_EDGE_TOLERANCE = 1e-12


def band_number(
    value: Column | str,
    cuts: Sequence[Column | float | None],
    *,
    right_closed: bool = False,
) -> Column:
    """Return the 1-based band number for ascending cut points, or null if the value or any cut point is null.

    A value equal to a cut point falls in the upper band, or in the lower band if ``right_closed`` is set.
    """
    value = as_column(value)
    comparisons = [value > cut if right_closed else value >= cut for cut in cuts]
    return sum((comparison.cast("int") for comparison in comparisons), lit(1))


def constant_array(values: Sequence[float], data_type: str) -> Column:
    """Build a numeric array that Spark constant-folds to one literal; ``lit`` creates an expression per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{data_type}>")


def search_sorted_cuts(
    value: Column | str, cuts: Sequence[float], data_type: str
) -> Column:
    """Count the ascending ``cuts`` that are <= ``value``. Uses binary search, so it scales to many cut points."""
    cuts_array = constant_array(cuts, data_type)

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(cuts_array, index + step - 1) <= as_column(value), index + step
        ).otherwise(index)

    steps = constant_array(
        [2**bit for bit in reversed(range(len(cuts).bit_length()))], "int"
    )
    return aggregate(steps, lit(0), advance)


def bin_number(
    value: Column | str, edges: Sequence[float], *, right_closed: bool
) -> Column:
    """Like ``band_number``, but return null for values outside the first and last edges."""
    bin_num = band_number(value, edges, right_closed=right_closed) - 1
    return when(bin_num.between(1, len(edges) - 1), bin_num)


def band_label(band_num: Column | str, labels: Sequence[str]) -> Column:
    """Return the label for a 1-based band number."""
    return get(lit(list(labels)), as_column(band_num) - 1)


def band_lower_bound(band_num: Column | str, cuts: Sequence[float | None]) -> Column:
    """Return the lower cut point of a band assigned by ``band_number``, or null for the first band."""
    return get(lit(list(cuts)).cast("array<double>"), as_column(band_num) - 2)


def shifted_log(value: Column | str, min_value: float | None) -> Column:
    """Compute ``ln(value + |min_value| + 1)``, which compresses long tails and also handles negative values."""
    return log(as_column(value).cast("double") + (abs(min_value or 0) + 1))


@dataclass(frozen=True)
class FixedWidthBins:
    """Fixed-width, right-closed bins over ``(start, stop]``, each identified by its upper edge."""

    start: int
    stop: int
    width: int = 100

    def __post_init__(self) -> None:
        if (
            self.width <= 0
            or self.stop <= self.start
            or (self.stop - self.start) % self.width
        ):
            raise ValueError(
                f"({self.start}, {self.stop}] can't be divided into bins of {self.width}"
            )

    @property
    def upper_edges(self) -> range:
        return range(self.start + self.width, self.stop + 1, self.width)

    def covers(self, value: Column | str) -> Column:
        """Check whether a value falls in any bin."""
        value = as_column(value)
        return (value > self.start) & (value <= self.stop)

    def upper_edge(self, value: Column | str) -> Column:
        """Return the upper edge of the value's bin, or null if the value is out of range."""
        bin_num = ceil((as_column(value).cast("double") - self.start) / self.width)
        return when(self.covers(value), (bin_num * self.width + self.start).cast("int"))


@dataclass(frozen=True)
class EqualWidthBins:
    """``count`` equal-width bins from ``lowest`` to ``highest``, inclusive.

    Integer bounds imply an integer column, which is binned with integer arithmetic so that floating-point
    rounding can't put a value that lies exactly on an edge in the wrong bin.
    """

    lowest: float
    highest: float
    count: int
    right_closed: bool = False

    @property
    def span(self) -> float:
        return self.highest - self.lowest

    def number(self, value: Column | str) -> Column:
        """Return the 1-based bin number of a value within the bounds."""
        value = as_column(value).cast(
            "bigint" if isinstance(self.span, int) else "double"
        )
        if self.span == 0:
            bin_num = lit(1)
        elif self.right_closed:
            bin_num = greatest(
                self.count - self._whole_bins(self.highest - value), lit(1)
            )
        else:
            bin_num = least(self._whole_bins(value - self.lowest) + 1, lit(self.count))
        return when(value.isNotNull(), bin_num).cast("bigint")

    def edges(self, bin_num: Column | str) -> dict[str, Column]:
        """Return the ``lo`` and ``hi`` edges of a bin."""
        bin_num = as_column(bin_num).cast("double")
        return {
            "lo": (bin_num - 1) * self.span / self.count + self.lowest,
            "hi": bin_num * self.span / self.count + self.lowest,
        }

    def _whole_bins(self, distance: Column) -> Column:
        if not isinstance(self.span, int):
            return floor(distance * self.count / self.span + _EDGE_TOLERANCE)
        if self.span * self.count >= 2**63:
            distance = distance.cast("decimal(20,0)")
        return call_function("div", distance * self.count, lit(self.span))
