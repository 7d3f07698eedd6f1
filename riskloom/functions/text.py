"""Expressions for normalizing, validating and recoding strings."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, equal_null, format_string, lit, trim, when

from riskloom.functions import as_column


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces. Tabs and non-breaking spaces are not trimmed."""
    return F.lower(trim(text))


def is_padded(text: Column | str) -> Column:
    """Check whether the text has leading or trailing spaces; false for null."""
    return ~equal_null(text, trim(text))


def yes_flag(text: Column | str) -> Column:
    """Return 1 for "yes" (case-insensitive) and 0 for anything else, including null and space-padded values."""
    return equal_null(F.lower(text), lit("yes")).cast("tinyint")


def is_yes_or_no(text: Column | str) -> Column:
    """Check for "yes" or "no" (case-insensitive), as opposed to a value that ``yes_flag`` defaults to 0."""
    return coalesce(F.lower(text).isin("yes", "no"), lit(False))


def map_values(value: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up a value in a static mapping; unmapped values become null."""
    value = as_column(value)
    return coalesce(
        *[when(value == old, new) for old, new in mapping.items()], lit(None)
    )


def recode_values(value: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Rename or merge categories using a static mapping; unmapped values are left unchanged."""
    return coalesce(map_values(value, mapping), value)


def interval_label(lower: Column | str, upper: Column | str) -> Column:
    """Format a right-closed interval, such as ``(-100, 0]``."""
    return format_string("(%s, %s]", lower, upper)
