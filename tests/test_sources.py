"""Tests for loading tables from directories, the catalog and an embedded database (no server required)."""

from __future__ import annotations

import os
import re
import subprocess
import sys
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType
from riskloom.plans.balances.risk import band_summary
from riskloom.plans.publishing.snapshots import snapshot_table, table_inventory
from riskloom.plans.publishing.views import finance_view
from riskloom.schemas import CUSTOMER_COLUMNS, SchemaMismatchError, enforce_schema
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import FolderSource, load_all_tables, read_table
from tests.samples import contact, write_table
from tests.support import collect_sorted_rows, table


def test_enforce_schema_reorders_and_casts_columns(spark):
    schema = StructType.fromDDL("id bigint, flag tinyint")
    source_df = table(spark, [(1, "x", 2)], "flag int, extra string, id int")
    assert enforce_schema(source_df, schema).dtypes == [
        ("id", "bigint"),
        ("flag", "tinyint"),
    ]
    with pytest.raises(
        SchemaMismatchError, match="extra is not declared; id is int, not bigint"
    ):
        enforce_schema(source_df, schema, exact=True)
    with pytest.raises(
        SchemaMismatchError, match="id is missing; flag is string, not tinyint"
    ):
        enforce_schema(table(spark, [("yes",)], "flag string"), schema)


def test_load_all_tables_continues_after_corrupt_file(spark, tmp_path):
    write_table(tmp_path / "contacts.parquet", "contacts", [contact(1)])
    OutputStore(spark, str(tmp_path)).publish({"published": lambda: spark.range(2)})
    (tmp_path / "notes.txt").write_text("not a table")
    (tmp_path / "damaged.parquet").write_text("deliberately not Parquet")
    load_result = load_all_tables(spark, FolderSource(spark, str(tmp_path)))
    assert (load_result.sizes, list(load_result.failures)) == (
        {"contacts": 1, "published": 2},
        ["damaged"],
    )
    inventory_df = table_inventory(spark, tmp_path, views=["lost"]).select(
        "table_name", "n_rows", isnull("failure")
    )
    expected = [
        ("contacts", 1, True),
        ("damaged", None, False),
        ("lost", None, False),
        ("published", 2, True),
    ]
    assert collect_sorted_rows(inventory_df) == expected


def test_stored_views_include_new_source_files(spark, tmp_path):
    write_table(
        tmp_path / "contacts.parquet" / "one.parquet",
        "contacts",
        [contact(1, in_default=1)],
    )
    finance_view(spark, str(tmp_path), str(tmp_path / "views"))
    write_table(tmp_path / "contacts.parquet" / "two.parquet", "contacts", [contact(2)])
    new_session_source = FolderSource(spark.newSession(), str(tmp_path / "views"))
    assert collect_sorted_rows(
        new_session_source.load("finance").select("id", "credit_default")
    ) == [(1, "yes"), (2, "no")]
    assert new_session_source.load("customers").columns == list(CUSTOMER_COLUMNS)
    assert new_session_source.names() == []


def test_view_reads_latest_version_and_persists_across_processes(
    spark, table_sets, tmp_path
):
    contacts_df = read_table(spark, table_sets["odd"], "contacts")
    clean_store = OutputStore(spark, str(tmp_path / "clean"))
    clean_store.stage("contacts", lambda: contacts_df.limit(10))
    assert (
        finance_view(spark, clean_store.folder, str(tmp_path / "views")).count() == 10
    )
    clean_store.stage("contacts", lambda: contacts_df.limit(123))
    assert FolderSource(spark, str(tmp_path / "views")).load("finance").count() == 123

    cli_args = [
        "table_inventory",
        "--master",
        "local[1]",
        "--tables",
        "views",
        "--set",
        'views=["finance"]',
    ]
    env = {**os.environ, "PYTHONPATH": str(Path(__file__).parents[1])}
    stdout = subprocess.check_output(
        [sys.executable, "-m", "riskloom", *cli_args], cwd=tmp_path, env=env
    )
    assert re.search(rb"finance[|] *true[|] *123[|]", stdout)
