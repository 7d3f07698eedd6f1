"""CSV exports that are compatible with other tools and round-trip losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.sources.versioned import VersionedTable

# Use RFC 4180 quoting instead of Spark's backslash escaping, and preserve whitespace.
# Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # With the default value, the reader drops NUL characters from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str) -> str:
    """Export ``df`` under ``path`` as CSV files with headers, and return the folder containing them.

    The new export atomically supersedes the previous one once all its files are written.
    """
    export_table = VersionedTable(df.sparkSession, path)
    folder = export_table.new_folder()
    df.write.options(**_CSV_OPTIONS).csv(export_table.location(folder))
    export_table.commit(folder)
    return export_table.location(folder)


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the latest export at ``path``, validating headers against ``schema``. If omitted, all columns are strings."""
    # Spark always reads empty fields as null, along with any value equal to ``nullValue``. That defaults to
    # the empty string, so use a random sentinel to preserve empty strings.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.options(**options).csv(
        VersionedTable(spark, path).location(), schema
    )
