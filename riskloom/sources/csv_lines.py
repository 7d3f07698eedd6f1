"""Strict line-by-line CSV reading and parsing.

Spark's CSV reader tolerates stray quotes and loosely formatted numbers, so malformed lines can load with
incorrect values. This parser accepts a line only if it matches the schema exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructType

from riskloom.functions import quoted
from riskloom.operators.joins import lookup_join
from riskloom.runtime import store

ACCEPTED = "accepted"
HEADER = "header"
REJECTED = "rejected"

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers keep matching linear and avoid stack overflows on long malformed lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files from a folder or glob as ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in parallel blocks. Line numbers come from per-block row counts to avoid sorting the lines.
    """
    block_keys = ["file_name", "_block"]
    metadata_exprs = [
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS _block",
    ]
    lines_df = store(
        spark.read.text(path).selectExpr(
            "monotonically_increasing_id() AS line_id", *metadata_exprs, "value"
        )
    )
    block_stats_df = lines_df.groupBy(*block_keys).agg(
        count("*").alias("n"), F.max("line_id").alias("last_id")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file_name").orderBy("_block"))
    offsets_df = block_stats_df.select(
        *block_keys, (last_line_no - col("last_id")).alias("_shift")
    )
    joined_df = lookup_join(lines_df, offsets_df, block_keys)
    return joined_df.selectExpr(
        "line_id", "file_name", "line_id + _shift AS line_no", "value AS line_text"
    )


def parse_lines(lines_df: DataFrame, text_col: str, schema: StructType) -> DataFrame:
    """Parse ``text_col`` into the string and integer columns of ``schema``, with a ``status`` and rejection ``reason``.

    Parsed columns are null unless the line is accepted. Empty fields become null; quoted empty strings are preserved.
    """
    unsupported_cols = [
        f.name for f in schema if not isinstance(f.dataType, (StringType, IntegralType))
    ]
    if unsupported_cols:
        raise TypeError(
            f"Only text and integer columns can be parsed, not {', '.join(unsupported_cols)}"
        )

    line = col(text_col)
    raw_fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )
    field_count = array_size("_contents")
    rejection_reasons = [
        when(line.isNull() | (line == ""), "empty line"),
        when(field_count.isNull(), "misplaced or unclosed quote"),
        when(
            field_count != len(schema),
            format_string(f"%d fields instead of {len(schema)}", field_count),
        ),
    ]
    parsed_cols = {}
    for index, field in enumerate(schema):
        raw_value = f"get(_contents, {index})"
        sql_type = field.dataType.simpleString()
        if isinstance(field.dataType, StringType):
            parsed_cols[field.name] = expr(raw_value)
        else:
            parsed_cols[field.name] = expr(
                f"if({raw_value} RLIKE r'{_INTEGER_PATTERN}', try_cast({raw_value} AS {sql_type}), NULL)"
            )
            is_invalid = expr(f"{quoted(field.name)} IS NULL AND {raw_value} != ''")
            rejection_reasons.append(
                when(is_invalid, f"{field.name} is not a valid {sql_type}")
            )

    is_header = line.eqNullSafe(",".join(schema.names))
    status = (
        when(is_header, HEADER).when(isnull("reason"), ACCEPTED).otherwise(REJECTED)
    )
    output_cols = [
        expr(f"if(status = '{ACCEPTED}', {name}, NULL) AS {name}")
        for name in map(quoted, schema.names)
    ]
    return (
        lines_df.withColumn("_contents", transform(raw_fields, _unquote))
        .withColumns(parsed_cols)
        .withColumn("reason", when(~is_header, coalesce(*rejection_reasons)))
        .withColumn("status", status)
        .select(*lines_df.columns, "status", "reason", *output_cols)
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)
