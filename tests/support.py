"""Helpers for building inputs, running SQL and comparing results regardless of row order."""

from __future__ import annotations

import hashlib
import io
import math
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.catalogue import EntryPoint, equivalent_sql
from riskloom.schemas import TABLE_SCHEMAS
from riskloom.sources.versioned import VersionedTable

RELATIVE_TOLERANCE = 1e-9
# Differences of nearly equal numbers need an absolute tolerance: their error doesn't shrink with their value.
_DIFFERENCE_COLUMNS = (
    "gap",
    "odds_step",
    "odds_excess_pct",
    "change_pct",
    "lo",
    "hi",
    "x",
)


def run_sql(sql: str, tables: str) -> pa.Table:
    """Run a DuckDB query with each table in the ``tables`` directory registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(tables, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def load_rows(tables: str, name: str) -> list[dict]:
    """Load a table as a list of dicts for the brute-force reference implementations."""
    return pq.read_table(Path(tables, f"{name}.parquet")).to_pylist()


def load_valid_scores(tables: str) -> list[dict]:
    """Load the risk scores whose probability is in [0, 1]."""
    scores = load_rows(tables, "risk_scores")
    return [
        row
        for row in scores
        if row["probability"] is not None and 0 <= row["probability"] <= 1
    ]


def is_held_out(key: int) -> bool:
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) < 0.3 * 2**32


def close_to(expected, rel: float = RELATIVE_TOLERANCE):
    """Recursively wrap floats in ``pytest.approx``, with no absolute tolerance to mask errors in tiny probabilities."""
    if isinstance(expected, dict):
        return {key: close_to(value, rel) for key, value in expected.items()}
    if isinstance(expected, (list, tuple)):
        return type(expected)(close_to(value, rel) for value in expected)
    return (
        pytest.approx(expected, rel=rel, abs=0)
        if isinstance(expected, float)
        else expected
    )


def evaluate(
    spark: SparkSession, expression: Column, values: list, data_type: str
) -> list:
    """Evaluate ``expression`` over a column ``x`` containing ``values``."""
    input_df = table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in input_df.select(expression).collect()]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_publishing(name: str, after: int = 0) -> Iterator[None]:
    """Inject and expect a failure between the write and commit of table ``name``, once ``after`` commits succeed."""
    original_commit = VersionedTable.commit
    attempts = count()

    def commit_or_fail(versioned_table: VersionedTable, *args, **kwargs) -> None:
        if versioned_table.path.endswith(f"/{name}") and next(attempts) >= after:
            raise RuntimeError("stopped by the test")
        original_commit(versioned_table, *args, **kwargs)

    with patch.object(VersionedTable, "commit", commit_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def max_exchange_rows(df: DataFrame) -> float:
    """Execute ``df`` and return the row count of its largest shuffle or broadcast, to three significant digits."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return max(
        map(float, re.findall(r"QueryStage .*rowCount=([\d.E+]+)", plan.getvalue()))
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows, sorted by non-float columns first so that floating-point noise can't reorder them."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        rows,
        key=lambda row: [(row[index] is not None, row[index]) for index in sort_order],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, counting duplicates and ignoring row order."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    actual_columns, expected_columns = (
        [(f.name, f.type) for f in side.schema] for side in (actual, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"{actual_columns} instead of {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    abs_tols = [
        1e-9 if name in _DIFFERENCE_COLUMNS or name.endswith("_change_pct") else 0
        for name in actual.column_names
    ]
    for row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row, abs_tols)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, entry_point: EntryPoint, tables: str
) -> None:
    """Assert that ``actual`` matches the result of the entry point's equivalent SQL on ``tables``."""
    assert_same_rows(actual, run_sql(equivalent_sql(entry_point), tables))


def _is_close(value, wanted, slack: float) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(
            value, wanted, rel_tol=RELATIVE_TOLERANCE, abs_tol=slack
        )
    return value == wanted
