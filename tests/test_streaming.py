"""Tests that streaming jobs produce the same tables regardless of arrival order, batch size and restarts."""

from __future__ import annotations

import math
import os
import random
from pathlib import Path

import pytest

from riskloom.sources.outputs import OutputStore
from riskloom.streaming import segments, sinks
from riskloom.streaming.contacts import (
    stream_clean_contacts,
    stream_deduplicate,
    stream_default_scoring,
)
from riskloom.streaming.feed import read_feed
from riskloom.streaming.monitors import stream_band_monitor, stream_daily_quality
from riskloom.streaming.segments import stream_product_risk
from tests.brute_force import fit_logistic_regression
from tests.samples import contact, make_message, edge_case_rows, write_table
from tests.support import (
    assert_matches_sql,
    close_to,
    get_final_plan,
    max_exchange_rows,
    collect_sorted_rows,
    settings,
    stopped_before_publishing,
)

ROWS = edge_case_rows()
QUARANTINE_CASES = {
    stream_daily_quality: ("messages_without_time", "changed_at"),
    stream_product_risk: ("messages_without_id", "id"),
}


class FeedSimulator:
    """Manage a job's input and output directories and deliver the feed in randomly ordered batches."""

    def __init__(self, base_dir: Path):
        self._folder, self._sent = base_dir, 0
        self.tables = str(base_dir)
        self.output = str(base_dir / "output")
        shuffled = random.Random(5).sample(
            ROWS["contact_feed"], len(ROWS["contact_feed"])
        )
        self.parts = [shuffled[start::3] for start in range(3)]
        self.replace_contacts(ROWS["contacts"])

    def send(self, *batches: list[dict]) -> None:
        for batch in batches:
            self._sent += 1
            write_table(
                self._folder / "contact_feed.parquet" / f"{self._sent}.parquet",
                "contact_feed",
                batch,
            )

    def replace_contacts(self, rows: list[dict]) -> None:
        write_table(self._folder / "contacts.parquet", "contacts", rows)


@pytest.fixture
def arrivals(tmp_path) -> FeedSimulator:
    return FeedSimulator(tmp_path)


def run_with_restart(spark, job, feed: FeedSimulator):
    """Run the job twice, replacing the contacts table in between. This must not affect the job's fitted state."""
    feed.send(feed.parts[0])
    job(spark, feed.tables, feed.output)
    feed.replace_contacts([contact(1)])
    feed.send(*feed.parts[1:])
    return job(spark, feed.tables, feed.output, files_per_batch=1)


def test_hot_key_is_deduplicated_before_shuffle_without_data_loss(spark, tmp_path):
    arrivals = FeedSimulator(tmp_path / "a folder")
    duplicates = [make_message(9000, 1)] * 3000
    arrivals.send(arrivals.parts[0] + duplicates, duplicates + arrivals.parts[1])
    job = sinks.StreamJob(spark, None)
    read_sink = job.append(
        "read", read_feed(job.outputs, arrivals.tables, files_per_batch=1)
    )
    job.run()
    sent_ids = [row["message_id"] for row in arrivals.parts[0] + arrivals.parts[1]]
    assert sorted(row.message_id for row in read_sink().collect()) == [
        *sorted(sent_ids),
        9000,
    ]
    assert_matches_sql(
        stream_daily_quality(spark, arrivals.tables),
        stream_daily_quality,
        arrivals.tables,
    )


def test_hot_key_is_deduplicated_across_files_without_rereading_processed_files(
    spark, arrivals
):
    def ingest_new_files() -> list[int]:
        job = sinks.StreamJob(spark, arrivals.output)
        read_sink = job.append(
            "read", read_feed(job.outputs, arrivals.tables, files_per_batch=25)
        )
        job.run()
        return sorted(row.message_id for row in read_sink().collect())

    arrivals.send(
        *[
            [make_message(message_id, 1), *[make_message(9000, 1)] * 60]
            for message_id in range(50)
        ]
    )
    assert ingest_new_files() == [*range(50), 9000]
    for file in Path(arrivals.tables, "contact_feed.parquet").iterdir():
        mtime_ns = file.stat().st_mtime_ns
        file.write_text("deliberately no longer Parquet")
        os.utime(file, ns=(mtime_ns, mtime_ns))
    arrivals.send([make_message(50, 1), *[make_message(9000, 1)] * 3000])
    assert ingest_new_files() == [*range(51), 9000]


def test_each_message_is_scored_once_with_initial_model(spark, arrivals):
    (intercept, slope), _, _ = fit_logistic_regression(
        [row for row in ROWS["contacts"] if row["balance"] is not None], ["balance"]
    )
    messages = sorted(
        {(row["message_id"], row["id"], row["balance"]) for row in ROWS["contact_feed"]}
    )
    assert collect_sorted_rows(
        run_with_restart(spark, stream_default_scoring, arrivals)
    ) == [
        close_to(
            (
                message_id,
                customer_id,
                balance,
                (
                    None
                    if balance is None
                    else 1 / (1 + math.exp(-intercept - slope * balance))
                ),
            )
        )
        for message_id, customer_id, balance in messages
    ]


@pytest.mark.parametrize(
    ("job", "table", "after"),
    [
        (stream_product_risk, "product_risk", 1),
        (stream_product_risk, "customers", 0),
        (stream_deduplicate, "distinct_contacts", 0),
        (stream_daily_quality, "daily_quality", 1),
    ],
)
def test_batch_is_applied_exactly_once_after_crash(
    spark, table_sets, arrivals, monkeypatch, job, table, after
):
    for module in (sinks, segments):
        monkeypatch.setattr(module, "BATCHES_PER_COMPACTION", 2)
    arrivals.send(*arrivals.parts)
    with stopped_before_publishing(table, after):
        job(spark, arrivals.tables, arrivals.output, files_per_batch=1)
    assert not spark.streams.active
    assert_matches_sql(
        job(spark, arrivals.tables, arrivals.output, files_per_batch=1),
        job,
        table_sets["odd"],
    )


@pytest.mark.usefixtures("as_if_large")
def test_unique_contacts_are_read_without_shuffle(spark, arrivals, monkeypatch):
    def send_and_deduplicate(*messages: dict):
        arrivals.send(list(messages))
        deduplicated_df = stream_deduplicate(spark, arrivals.tables, arrivals.output)
        assert_matches_sql(deduplicated_df, stream_deduplicate, arrivals.tables)
        return deduplicated_df

    monkeypatch.setattr(sinks, "BATCHES_PER_COMPACTION", 3)
    unique_messages = [
        make_message(message_id, message_id % 7, balance=1000 + message_id)
        for message_id in range(100, 1000)
    ]
    null_job = make_message(10, None, job=None)
    blank_job = make_message(11, 5, job="")
    initial_df = send_and_deduplicate(
        *unique_messages[:600],
        null_job,
        null_job,
        blank_job,
        make_message(12, 9),
        make_message(13, 9),
    )
    assert "Exchange" not in get_final_plan(initial_df)
    assert (
        max_exchange_rows(
            send_and_deduplicate(
                *unique_messages[600:], null_job, make_message(1, 8, job=None)
            )
        )
        < 50
    )
    send_and_deduplicate(make_message(2, None, job=""))
    assert (
        max_exchange_rows(
            send_and_deduplicate(
                unique_messages[0],
                make_message(3, 4, job=None),
                make_message(14, 1, age=None),
            )
        )
        < 50
    )


def test_customer_update_empties_previous_segment(spark, arrivals):
    arrivals.send(
        [make_message(1, 7, loan="yes")],
        [make_message(3, 7, week=2, balance=None)],
        [make_message(2, 7, week=1)],
    )
    report = stream_product_risk(
        spark, arrivals.tables, arrivals.output, files_per_batch=1
    )
    assert collect_sorted_rows(report) == [(1, "neither", 1, None, 0, 0.0)]
    assert (
        len(OutputStore(spark, arrivals.output).table("product_risk").versions()) == 3
    )


@pytest.mark.parametrize(
    "job",
    [
        stream_default_scoring,
        stream_deduplicate,
        stream_daily_quality,
        stream_product_risk,
    ],
)
def test_empty_feed_returns_empty_table_and_preserves_session_config(
    spark, arrivals, job
):
    Path(arrivals.tables, "contact_feed.parquet").mkdir()
    assert job(spark, arrivals.tables, arrivals.output).isEmpty()
    assert all(spark.conf.get(key, None) is None for key in sinks.STATE_SETTINGS)


def test_local_session_defaults_to_one_state_store_per_core(spark, arrivals):
    arrivals.send(arrivals.parts[0])
    partitions_key = "spark.sql.shuffle.partitions"
    with settings(spark, {partitions_key: "3"}):
        spark.conf.unset(partitions_key)
        stream_deduplicate(spark, arrivals.tables, arrivals.output)
        assert spark.conf.get(partitions_key, None) is None
    state_store_dirs = Path(arrivals.output).glob(
        "_progress/distinct_contacts/state/0/[0-9]*"
    )
    assert len(list(state_store_dirs)) == spark.sparkContext.defaultParallelism
