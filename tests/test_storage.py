"""Tests for versioned publishing, backups and batch tables, including partial write failures."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from riskloom.operators.joins import Lookup
from riskloom.operators.ordering import newest_per_key
from riskloom.sources import backups
from riskloom.sources.batches import BatchTable, UpsertTable, daily_batch_names
from riskloom.sources.outputs import OutputStore
from riskloom.sources.versioned import VersionNotFoundError, VersionedTable
from tests.support import collect_sorted_rows, count_rows_read, table


@pytest.fixture
def stored(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "a table"))


def make_failing_df(spark):
    return spark.range(8, numPartitions=4).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("stop"))
    )


def test_reading_unpublished_table_raises(spark, stored):
    stored.stage(spark.range(3))
    with pytest.raises(VersionNotFoundError):
        stored.read()


def test_failed_write_preserves_previous_version(spark, stored):
    stored.publish(spark.range(1))
    with pytest.raises(PySparkException):
        stored.publish(make_failing_df(spark).toDF("id"))
    assert collect_sorted_rows(stored.read()) == [(0,)]


def test_snapshot_isolation_and_rollback(spark, stored):
    stored.publish(spark.range(1), tag="first, 100%/ok")
    snapshot_df = stored.read()
    stored.publish(spark.range(2))
    assert (snapshot_df.count(), stored.read().count()) == (1, 2)
    stored.roll_back(1)
    assert (stored.read().count(), stored.latest().number, stored.latest().tag) == (
        1,
        3,
        "first, 100%/ok",
    )
    with pytest.raises(VersionNotFoundError):
        stored.roll_back(9)


def test_version_failing_validation_is_not_published(spark, stored):
    rules = {"positive": col("id") > 0, "small": col("id") < 10}
    assert stored.publish_if_sound(table(spark, [(1,)], "id int"), rules).passed
    audit = stored.publish_if_sound(
        table(spark, [(2,), (-1,), (None,)], "id int"), rules
    )
    assert (audit.passed, audit.violations) == (False, {"positive": 2, "small": 1})
    assert collect_sorted_rows(stored.read()) == [(1,)]


def test_checksum_ignores_row_order_but_detects_duplicates_and_null_positions(spark):
    a, b = ("x", None), (None, "x")
    digests = [
        backups.checksum(table(spark, rows, "p string, q string"))
        for rows in ([a, b], [b, a], [a, a], [b, b])
    ]
    assert digests[0] == digests[1]
    assert len(set(digests)) == 3


def test_backup_is_written_once_and_restores_all_rows(spark, stored, tmp_path):
    rows = [(None, ""), (1, None), (1, None), (2, " É ")]
    backup = VersionedTable(spark, str(tmp_path / "backup"))
    stored.publish(table(spark, rows, "id bigint, job string"))
    backups.back_up(stored.read(), backup)
    stored.publish(stored.read().dropna())
    for backup_fn in (backups.back_up, backups.back_up_once):
        with pytest.raises(backups.BackupExistsError):
            backup_fn(stored.read(), backup)
    backups.restore(stored, backup)
    assert (
        collect_sorted_rows(stored.read())
        == collect_sorted_rows(backups.back_up_once(stored.read(), backup))
        == rows
    )
    assert len(backup.versions()) == 1


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], [(None, ""), (1, None), (1, None), (2, " É ")]]
)
def test_backup_reads_source_once_and_is_tagged_with_checksum(
    spark, stored, tmp_path, rows
):
    stored.publish(table(spark, rows, "id bigint, job string"))
    backup = VersionedTable(spark, str(tmp_path / "backup"))
    assert count_rows_read(
        spark, lambda: backups.back_up(stored.read(), backup)
    ) == 2 * len(rows)
    assert backup.latest().tag == backups.checksum(stored.read())


def test_backup_that_differs_from_source_is_rejected(spark, stored, monkeypatch):
    original_stage = stored.stage
    monkeypatch.setattr(stored, "stage", lambda df: original_stage(df.limit(2)))
    with pytest.raises(backups.BackupMismatchError):
        backups.back_up(spark.range(3), stored)
    assert stored.latest() is None


def test_batch_append_is_idempotent(spark, tmp_path):
    daily_df = table(
        spark,
        [(date(2025, 2, 3), 1), (date(2025, 1, 6), 2), (date(2025, 2, 3), 3)],
        "day date, n int",
    )
    batches = BatchTable(spark, str(tmp_path), daily_df.schema)
    assert batches.read().isEmpty()
    for incoming_df in (daily_df.filter("n = 2"), daily_df):
        batches.append_each(
            incoming_df, "day", daily_batch_names(incoming_df, "day", "n")
        )
    assert not batches.append(daily_df, batches.names()[1])
    assert [name[:12] for name in batches.names()] == ["2025-01-06_1", "2025-02-03_2"]
    assert collect_sorted_rows(batches.read()) == collect_sorted_rows(daily_df)


def test_compaction_preserves_read_results(spark, tmp_path):
    make_df = partial(table, spark, schema="id int, version int")
    get_latest_records = partial(newest_per_key, key=["id"], version=["version"])
    upserts = UpsertTable(
        spark, str(tmp_path), make_df([]).schema, ["id"], get_latest_records
    )
    upserts.start_from(make_df([(1, 1), (2, 5)]))
    upserts.changes.append(make_df([(1, 2), (2, 4), (3, 1)]), "first")
    upserts.compact(min_batches=2)
    assert len(upserts.snapshots.versions()) == 1
    before = collect_sorted_rows(upserts.read())
    upserts.compact()
    upserts.start_from(make_df([(9, 9)]))
    assert (
        collect_sorted_rows(upserts.read())
        == collect_sorted_rows(upserts.snapshots.read())
        == before
        == [(1, 2), (2, 5), (3, 1)]
    )
    upserts.changes.append(make_df([(3, 2)]), "second")
    assert collect_sorted_rows(
        upserts.read(Lookup(table(spark, [(3,), (4,)], "id int"), ["id"]))
    ) == [(3, 2)]


def test_rerun_republishes_unless_resuming(spark, tmp_path):
    OutputStore(spark, str(tmp_path)).publish({"sizes": lambda: spark.range(1)})
    assert (
        OutputStore(spark, str(tmp_path)).stage("sizes", lambda: spark.range(2)).count()
        == 2
    )
    resumed_store = OutputStore(spark, str(tmp_path), resume=True)
    resumed_store.publish({"sizes": pytest.fail, "new.csv": lambda: spark.range(3)})
    assert collect_sorted_rows(resumed_store.contents()) == [
        ("new.csv", 3, 1),
        ("sizes", 2, 1),
    ]
