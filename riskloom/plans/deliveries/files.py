"""Ingestion of deliveries from raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.operators.counting import count_rows, crosstab
from riskloom.schemas import CONTACTS_RAW_SCHEMA
from riskloom.sources.csv_lines import (
    ACCEPTED,
    HEADER,
    REJECTED,
    parse_lines,
    read_lines,
)
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import TableSourceLike, read_table


def load_delivery_files(
    spark: SparkSession,
    tables: TableSourceLike,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Parse a delivery's CSV lines and return each line's status, with parsed values for accepted lines.

    Publishes accepted lines as ``contacts_raw``, ready for the cleaning jobs; rejected lines as
    ``quarantine``, with their source location, raw text and rejection reason; and status counts per file. A rerun
    publishes new versions of these tables instead of appending to them.

    Reads from the directory or glob pattern ``files`` if given, otherwise from the ``contact_lines`` table.
    """
    outputs = OutputStore(spark, output)
    status = col("status")
    raw_lines = (
        read_lines(spark, files)
        if files
        else read_table(spark, tables, "contact_lines")
    )
    parsed = parse_lines(raw_lines, "line_text", CONTACTS_RAW_SCHEMA)
    rejected_text = when(status == REJECTED, col("line_text"))
    lines = outputs.stage(
        "parsed_lines", lambda: parsed.withColumn("line_text", rejected_text)
    )
    outputs.publish(
        {
            "contacts_raw": lambda: lines.filter(status == ACCEPTED).select(
                *CONTACTS_RAW_SCHEMA.names
            ),
            "quarantine": lambda: lines.filter(status == REJECTED).drop(
                "status", *CONTACTS_RAW_SCHEMA.names
            ),
            "file_counts": lambda: _count_statuses_per_file(lines),
        }
    )
    return lines.select("line_id", "status", *CONTACTS_RAW_SCHEMA.names)


def _count_statuses_per_file(lines: DataFrame) -> DataFrame:
    status_columns = {f"n_{status}": status for status in (ACCEPTED, REJECTED, HEADER)}
    return crosstab(
        count_rows(lines, "file_name", "status"),
        ["file_name"],
        "status",
        status_columns,
    )
