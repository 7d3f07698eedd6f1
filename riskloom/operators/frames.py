"""Helpers for building a report's fixed rows, such as bands or bins, including those with no data."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from rows embedded in the query plan.

    Unlike with ``createDataFrame``, reading the result does not start a Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def complete_combinations(
    report_df: DataFrame,
    levels: Mapping[str, Sequence[Any]],
    fill_values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Expand a report to one row per combination of the declared ``levels`` of its keys.

    The report must have at most one row per combination and no others, which bounds its size. Missing rows
    get 0 for ``n``, the defaults in ``fill_values``, and null elsewhere. The result is one small partition in
    declared order, so an unpartitioned window over it is safe.
    """
    keys = list(levels)
    combinations_df = literal_rows(
        report_df.sparkSession,
        product(*levels.values()),
        report_df.select(*keys).schema,
    )
    count_default = {"n": 0} if "n" in report_df.columns else {}
    return combinations_df.join(broadcast(report_df), keys, "left").fillna(
        {**count_default, **(fill_values or {})}
    )
