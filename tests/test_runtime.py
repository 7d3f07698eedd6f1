"""Tests for the shared directory, concurrent jobs and the CLI."""

from __future__ import annotations

import json
import time
from types import SimpleNamespace

import pytest

from riskloom import runtime
from riskloom.catalogue import entry_points
from riskloom.cli import main
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import CatalogSource
from tests.samples import contact, raw_contact, write_tables
from tests.support import collect_sorted_rows, settings


def test_scratch_dir_uses_configured_checkpoint_dir(spark, tmp_path):
    runtime.get_shared_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {runtime.CHECKPOINT_SETTING: str(tmp_path)}):
            assert runtime.new_scratch_dir(spark, "outputs").startswith(
                f"{tmp_path}/outputs-"
            )


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("keep", [runtime.materialize, runtime.store])
def test_materialized_table_is_unaffected_by_source_overwrite(spark, tmp_path, keep):
    tables = write_tables(tmp_path, contacts=[contact(1)])
    materialized_df = keep(
        spark.read.parquet(f"{tables}/contacts.parquet").select("id")
    )
    write_tables(tmp_path, contacts=[contact(2)])
    assert collect_sorted_rows(materialized_df) == [(1,)]


def test_concurrent_readers_share_one_computation(spark):
    class SlowResource:
        @runtime.computed_once
        def value(self):
            time.sleep(0.1)
            return object()

    resource = SlowResource()
    assert len(set(runtime.run_concurrently(spark, [lambda: resource.value] * 6))) == 1


def test_cli_lists_all_entry_points_without_job_name(capsys):
    assert main([]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        entry_points()
    )


def test_cli_output_can_be_used_as_next_job_input(spark, tmp_path):
    tables = write_tables(
        tmp_path, contacts_raw=[raw_contact(1, deposit="YES"), raw_contact(2, age=41)]
    )
    clean_dir = str(tmp_path / "clean")
    reports_dir = str(tmp_path / "reports")
    assert main(["clean_basic", "--tables", tables, "--output", clean_dir]) == 0
    assert (
        main(
            [
                "conversion_by_weekday",
                "--tables",
                clean_dir,
                "--output",
                reports_dir,
                "--set",
                "year=2025",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        OutputStore(spark, reports_dir).read("conversion_by_weekday")
    ) == [(1, 2, 1, 50.0)]


@pytest.mark.usefixtures("spark")
def test_cli_reports_unreachable_source_as_one_line_error(tmp_path, capsys):
    connection_file = tmp_path / "connection.json"
    connection_file.write_text(json.dumps({"url": "jdbc:derby:memory:absent"}))
    assert main(["band_summary", "--connection", str(connection_file)]) == 1
    assert (
        "error: Could not load contacts from the derby database"
        in capsys.readouterr().err
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["nothing", "--tables", "x"],
        ["band_summary"],
        ["band_summary", "--tables", "x", "--set", "a=1"],
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_cli_describe_lists_job_parameters(capsys):
    assert main(["full_delivery_run", "--describe"]) == 0
    assert capsys.readouterr().out.endswith("Parameters: output=None, recipe=dedup\n")


def test_catalog_source_supports_reports_but_not_streaming_jobs(
    spark, table_sets, tmp_path, capsys
):
    catalog = CatalogSource(spark, "tables_under_test")
    catalog.create(str(tmp_path))
    spark.catalog.createTable(
        catalog.qualified("contacts"),
        f"{table_sets['uniform']}/contacts.parquet",
        "parquet",
    )
    assert catalog.names() == ["contacts"]
    assert main(["conversion_by_channel", "--database", catalog.database]) == 0
    assert "telephone" in capsys.readouterr().out
    assert main(["stream_deduplicate", "--database", catalog.database]) == 1
    assert "needs contact_feed as files" in capsys.readouterr().err
