"""Read-only checks for missing values, untrimmed whitespace, misspellings and duplicates in the raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import audits, duplicates
from riskloom.operators.counting import with_unit_counts, level_counts
from riskloom.schemas import (
    CONTACT_DETAIL_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    FLAG_COLUMNS,
    get_string_columns,
)
from riskloom.sources.tables import TableSourceLike, read_table


def column_profile(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Report each column's data type and its null, non-null and blank counts."""
    return audits.profile_columns(read_table(spark, tables, "contacts_raw"))


def approx_column_profile(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Estimate the distinct count of every column in a single pass."""
    return audits.estimate_distinct(read_table(spark, tables, "contacts_raw"))


def missing_cells(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """List every null or blank value with its contact id for follow-up."""
    return audits.find_missing_values(read_table(spark, tables, "contacts_raw"), "id")


def incomplete_contacts(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return the full rows that contain a null or blank, so missing values can be reviewed in context."""
    return audits.find_incomplete_rows(read_table(spark, tables, "contacts_raw"))


def whitespace_rows(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Find contacts whose values have leading or trailing spaces, which would split one category into two."""
    padded_rows = audits.find_padded_rows(read_table(spark, tables, "contacts_raw"))
    return padded_rows.select("id", *DEMOGRAPHIC_COLUMNS, "padded_columns")


def flag_combinations(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Count the spellings in the four yes/no columns, since encoding maps any unrecognised spelling to 0."""
    return audits.count_flag_spellings(
        with_unit_counts(read_table(spark, tables, "contacts_raw")), FLAG_COLUMNS
    )


def raw_level_counts(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Compute value counts for age and every string column, including nulls."""
    raw_contacts = read_table(spark, tables, "contacts_raw")
    return level_counts(raw_contacts, ["age", *get_string_columns(raw_contacts.schema)])


def key_violations(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Find duplicate or null ids and report whether their rows are exact duplicates or conflicting records."""
    return duplicates.find_key_violations(
        read_table(spark, tables, "contacts_raw"), "id"
    )


def duplicate_groups(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Find suspected duplicates: contacts that match on every column except id and possibly age."""
    match_columns = [name for name in CONTACT_DETAIL_COLUMNS if name != "age"]
    groups = duplicates.find_duplicate_combinations(
        read_table(spark, tables, "contacts_raw"), match_columns, "age"
    )
    return groups.withColumnRenamed("n_variants", "n_ages")


def duplicate_rows(spark: SparkSession, tables: TableSourceLike) -> DataFrame:
    """Return the rows that deduplication would drop, each with the id of the retained record."""
    return duplicates.find_redundant_duplicates(
        read_table(spark, tables, "contacts_raw"), "id"
    )
