"""Tests for batch job outputs, failure recovery and reruns."""

from __future__ import annotations

from pathlib import Path

import pytest
from riskloom.plans.deliveries.end_to_end import (
    delivery_to_risk_report,
    full_delivery_run,
)
from riskloom.plans.deliveries.merging import MergedContacts, merge_deliveries
from riskloom.plans.publishing.changes import publish_checked
from riskloom.schemas import SchemaMismatchError
from riskloom.sources.backups import BackupExistsError
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import read_table
from tests.samples import contact, make_message, raw_contact, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    stopped_before_publishing,
)

CLEANING_REPORTS = {
    "fill_preview",
    "cleaning_steps",
    "whitespace_rows",
    "flag_combinations",
}


def published_versions(directory: Path) -> set[Path]:
    return set(directory.glob("*/_published/0*"))


def test_schema_mismatch_fails_before_any_write(spark, table_sets, tmp_path):
    raw_df = read_table(spark, table_sets["odd"], "contacts_raw")
    raw_df.withColumnRenamed("balance", "amount").write.parquet(
        str(tmp_path / "contacts_raw.parquet")
    )
    with pytest.raises(SchemaMismatchError, match="balance is missing"):
        delivery_to_risk_report(spark, str(tmp_path), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_validated_change_retains_previous_version_for_rollback(spark, tmp_path):
    raw_rows = [
        raw_contact(1),
        raw_contact(2, marital=None),
        raw_contact(3, job=None, marital=None),
    ]
    attempts_df = publish_checked(
        spark, write_tables(tmp_path, contacts_raw=raw_rows), str(tmp_path / "output")
    )
    assert collect_sorted_rows(attempts_df) == [
        (1, 1, 1, False, 3, 2),
        (2, 2, 0, True, 3, 0),
    ]
    published_table = OutputStore(spark, str(tmp_path / "output")).table("contacts_raw")
    assert collect_sorted_rows(published_table.read().select("id", "marital")) == [
        (1, "married"),
        (2, "married"),
        (3, "unknown"),
    ]
    published_table.roll_back(1)
    assert_same_rows(
        published_table.read(), read_table(spark, str(tmp_path), "contacts_raw")
    )


def test_interrupted_rerun_preserves_audited_version(spark, tmp_path):
    tables = write_tables(tmp_path, contacts_raw=[raw_contact(1, marital=None)])
    output_dir = str(tmp_path / "output")
    publish_checked(spark, tables, output_dir)
    for commits_before_failure in (0, 1):
        with stopped_before_publishing("contacts_raw", commits_before_failure):
            publish_checked(spark, tables, output_dir)
        assert collect_sorted_rows(
            read_table(spark, output_dir, "contacts_raw").select("marital")
        ) == [("unknown",)]


def test_merge_includes_late_arriving_part_of_delivery(spark, tmp_path):
    early_batch = [
        make_message(1, 1, balance=11),
        make_message(2, None),
        make_message(3, 5, week=1),
    ]
    late_batch = [
        make_message(4, 6, week=1),
        make_message(5, None),
        make_message(6, 1, balance=12),
        make_message(7, None, week=1),
        early_batch[1],
    ]
    output_dir = str(tmp_path / "output")
    for feed in (early_batch, early_batch + late_batch, early_batch + late_batch):
        tables = write_tables(
            tmp_path, contacts=[contact(1), contact(2)], contact_feed=feed
        )
        assert_matches_sql(
            merge_deliveries(spark, tables, output_dir), merge_deliveries, tables
        )
    merged = MergedContacts(OutputStore(spark, output_dir))
    assert collect_sorted_rows(merged.quarantine().select("message_id")) == [
        (2,),
        (5,),
        (7,),
    ]
    assert merged.applied_deliveries() == ["2025-01-13", "2025-01-20"]
    assert len(OutputStore(spark, output_dir).table("contacts").versions()) == 3


def test_merge_is_atomic_per_delivery_and_resumes_after_failure(spark, tmp_path):
    first_batch = [
        make_message(1, 1, balance=11),
        make_message(2, 5, balance=51),
        make_message(3, None),
    ]
    second_batch = [
        make_message(4, 1, week=1, balance=12),
        make_message(5, 6, week=1, balance=61),
    ]
    late_message = {
        **make_message(6, 1, week=2, balance=10),
        "changed_at": first_batch[0]["changed_at"],
    }
    feed = [
        late_message,
        *second_batch,
        *first_batch,
        first_batch[2],
        make_message(7, None, week=3),
    ]
    tables = write_tables(
        tmp_path, contacts=[contact(1), contact(2)], contact_feed=feed
    )
    output_dir = str(tmp_path / "output")
    merged = MergedContacts(OutputStore(spark, output_dir))

    with stopped_before_publishing("changes", after=1):
        merge_deliveries(spark, tables, output_dir)
    assert merged.applied_deliveries() == ["2025-01-13"]
    committed_rows = collect_sorted_rows(
        merged.read().select("id", "balance", "action")
    )
    assert committed_rows == [(1, 11, "updated"), (2, 100, "kept"), (5, 51, "inserted")]

    for _ in range(2):
        assert_matches_sql(
            merge_deliveries(spark, tables, output_dir), merge_deliveries, tables
        )
        assert merged.applied_deliveries() == [
            "2025-01-13",
            "2025-01-20",
            "2025-01-27",
            "2025-02-03",
        ]
        assert collect_sorted_rows(merged.quarantine().select("message_id")) == [
            (3,),
            (7,),
        ]
    assert_same_rows(
        read_table(spark, output_dir, "contacts"),
        merged.read().drop("action", "message_id"),
    )
