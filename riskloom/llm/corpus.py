"""Helpers for keying corpus rows and joining operator results back to them.

Ids may be null or duplicated, so rows use a composite key of id and text hash. Rows with the same key are
interchangeable and get the same results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from riskloom.operators.joins import lookup_join

ROW_KEY = ("doc_id", "text_hash")


def row_key() -> list[Column]:
    """Return the column expressions for ``ROW_KEY``."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key and sanitized text of each row."""
    return docs.select(*row_key(), sanitized_text())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = "_" * (max(map(len, df.columns)) + 1)
    packed = df.withColumn(temp_name, struct_col)
    return packed.withColumns(
        {
            name: packed[temp_name][name]
            for name in packed.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_keys`` on the row key, preserving all columns."""
    packed = docs.select(*row_key(), struct("*").alias("row"))
    return lookup_join(
        packed, excluded_keys.select(*ROW_KEY).distinct(), ROW_KEY, "left_anti"
    ).select("row.*")


def find_heavy_hitters(counts: DataFrame, limit: int) -> DataFrame:
    """Return the rows whose ``n`` is at least ``1 / limit`` of the total. At most ``limit`` rows can qualify.

    ``counts`` is scanned twice.
    """
    return counts.filter(col("n") >= counts.select(F.sum("n") / limit).scalar())
