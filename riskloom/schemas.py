"""Schema definitions for the bank's tables, and schema enforcement for loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaMismatchError(ValueError):
    """Raised when a table does not match its declared schema."""


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _contact_types(flag_type: DataType) -> dict[str, DataType]:
    return {
        "id": LongType(),
        "age": IntegerType(),
        "job": StringType(),
        "marital": StringType(),
        "education": StringType(),
        "in_default": flag_type,
        "balance": IntegerType(),
        "housing": flag_type,
        "loan": flag_type,
        "contact": StringType(),
        "contact_day": IntegerType(),
        "contact_month": StringType(),
        "duration": IntegerType(),
        "campaign": IntegerType(),
        "pdays": IntegerType(),
        "previous": IntegerType(),
        "poutcome": StringType(),
        "deposit": flag_type,
    }


CONTACTS_SCHEMA = _build_schema(**_contact_types(ByteType()))
CONTACTS_RAW_SCHEMA = _build_schema(**_contact_types(StringType()))
CONTACT_FEED_SCHEMA = _build_schema(
    message_id=LongType(),
    delivered_on=DateType(),
    changed_at=TimestampNTZType(),
    **_contact_types(StringType()),
)

TABLE_SCHEMAS = {
    "contacts": CONTACTS_SCHEMA,
    "contacts_raw": CONTACTS_RAW_SCHEMA,
    "contact_feed": CONTACT_FEED_SCHEMA,
    "contact_lines": _build_schema(
        line_id=LongType(),
        file_name=StringType(),
        line_no=IntegerType(),
        line_text=StringType(),
    ),
    "risk_scores": _build_schema(
        id=LongType(), balance=IntegerType(), probability=DoubleType()
    ),
    "level_labels": _build_schema(
        field_name=StringType(),
        raw_value=StringType(),
        display_label=StringType(),
        display_rank=IntegerType(),
    ),
}

FLAG_COLUMNS = ("in_default", "housing", "loan", "deposit")
PRODUCT_COLUMNS = ("deposit", "housing", "loan")
DEMOGRAPHIC_COLUMNS = ("job", "marital", "education")
MEASURE_COLUMNS = (
    "age",
    "balance",
    "contact_day",
    "duration",
    "campaign",
    "pdays",
    "previous",
)
CONTACT_DETAIL_COLUMNS = tuple(name for name in CONTACTS_SCHEMA.names if name != "id")
FINANCE_COLUMNS = (
    "id",
    "age",
    *DEMOGRAPHIC_COLUMNS,
    "in_default",
    "balance",
    "housing",
    "loan",
    "deposit",
)
CUSTOMER_COLUMNS = tuple(name for name in FINANCE_COLUMNS if name != "in_default")

# Storage systems support different type widths, so types in the same family are treated as compatible.
_TYPE_FAMILIES = (IntegralType, FractionalType, (TimestampType, TimestampNTZType))


def get_string_columns(schema: StructType) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def _is_same_type_family(actual_type: DataType, expected_type: DataType) -> bool:
    return actual_type == expected_type or any(
        isinstance(actual_type, family) and isinstance(expected_type, family)
        for family in _TYPE_FAMILIES
    )


def enforce_schema(
    df: DataFrame, schema: StructType, *, exact: bool = False
) -> DataFrame:
    """Select, order and cast columns to match ``schema``, or raise ``SchemaMismatchError``.

    With ``exact``, also reject extra columns and types that are compatible but not identical.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{name} is not declared"
        for name in actual_types
        if exact and name not in schema.names
    ]
    casts = {}
    for field in schema:
        name, expected_type = field.name, field.dataType
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] != expected_type:
            casts[name] = col(name).cast(expected_type)
            if exact or not _is_same_type_family(actual_types[name], expected_type):
                errors.append(
                    f"{name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
                )
    if errors:
        raise SchemaMismatchError(
            "The table doesn't have its declared schema: " + "; ".join(errors)
        )
    return (df.withColumns(casts) if casts else df).select(*schema.names)
