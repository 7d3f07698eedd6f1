"""Encoding of string columns as binary flags, display labels and dummy variables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit

from riskloom.functions.text import map_values, yes_flag
from riskloom.operators.counting import stack_levels
from riskloom.operators.joins import Lookup
from riskloom.operators.ordering import add_row_numbers
from riskloom.runtime import materialize


def encode_flags(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Encode yes/no strings as 1 and 0; see ``yes_flag``."""
    return df.withColumns({flag: yes_flag(flag) for flag in flags})


def attach_labels(
    df: DataFrame, labels: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_label`` and ``<column>_rank`` from a stored lookup table.

    ``labels`` has a ``display_label`` and ``display_rank`` per ``field_name`` and ``raw_value``. Unmatched values
    use the raw value as their label and get a null rank.
    """
    for column in columns:
        label_col = f"{column}_label"
        lookup_df = labels.filter(col("field_name") == column).select(
            col("raw_value").alias(column),
            col("display_label").alias(label_col),
            col("display_rank").alias(f"{column}_rank"),
        )
        df = (
            Lookup(lookup_df, [column], stored=True)
            .join(df)
            .withColumn(label_col, coalesce(label_col, column))
        )
    return df


def dummy_slots(
    df: DataFrame, baselines: Mapping[str, str], first_slot: int = 0
) -> DataFrame:
    """Assign a dummy variable index (``slot``) to each ``column_name`` and non-null, non-baseline ``level``.

    Slots are ordered by the column order in ``baselines`` and then by level, so they don't depend on row order. The
    result stays distributed because a dirty column can have more levels than fit on one machine.
    """
    columns = list(baselines)
    levels = (
        stack_levels(df, columns)
        .filter(col("level") != map_values("column_name", baselines))
        .distinct()
    )
    column_order = array_position(lit(columns), col("column_name"))
    slot = (col("place") + (first_slot - 1)).cast("int").alias("slot")
    return materialize(
        add_row_numbers(levels, [column_order, "level"]).select(
            slot, "column_name", "level"
        )
    )


def attach_slots(df: DataFrame, slots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_slot``: the ``dummy_slots`` index of the row's active dummy variable, or null if all are 0."""
    for column in columns:
        lookup_df = slots.filter(col("column_name") == column)
        lookup_df = lookup_df.select(
            col("level").alias(column), col("slot").alias(f"{column}_slot")
        )
        df = Lookup(lookup_df, [column], stored=True).join(df)
    return df
