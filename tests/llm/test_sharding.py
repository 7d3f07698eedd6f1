"""Tests for slot table balance and stability, shard assignment and sharded writes."""

from __future__ import annotations

from collections import Counter

import pytest

from riskloom.llm.queries import document_shards
from riskloom.llm.sharding import assign_shards, build_slot_table, write_shards
from tests.llm.corpora import corpus, edge_case_rows, sorted_rows, with_clashing_columns
from tests.support import get_final_plan, load_rows


@pytest.mark.parametrize(("shards", "slots"), [(1, 2), (7, 7), (10, 101), (64, 65_537)])
def test_shard_sizes_differ_by_at_most_one_slot(shards, slots):
    sizes = Counter(build_slot_table(range(shards), slots))
    assert (
        len(sizes) == shards
        and sizes.total() == slots
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_removing_shard_reassigns_few_slots_from_other_shards():
    before = build_slot_table(range(50))
    after = build_slot_table([shard for shard in reversed(range(50)) if shard != 17])
    assert sum(
        old != new for old, new in zip(before, after, strict=True) if old != 17
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [(0, 7), (8, 7), (3, 9), (1, 1), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(range(shards), slots)


def test_assigns_rows_evenly_by_slot_table_without_shuffle(spark):
    sharded_df = assign_shards(spark.range(40_000).toDF("doc_id"), range(8), slots=1009)
    slot_table = build_slot_table(range(8), 1009)
    rows = sharded_df.collect()
    assert all(row.shard == slot_table[row.slot] for row in rows)
    assert all(
        4700 < size < 5300 for size in Counter(row.shard for row in rows).values()
    )
    assert "Exchange hashpartitioning" not in get_final_plan(sharded_df)
    assert (
        assign_shards(
            spark.range(9).selectExpr("int(id) doc_id"), range(8), slots=1009
        ).collect()
        == rows[:9]
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_written_shards_round_trip(spark, tmp_path, rows):
    docs = with_clashing_columns(corpus(spark, rows), "shard", "slot")
    written_df = write_shards(docs, str(tmp_path / "shards"), range(4), slots=101)
    assert sorted_rows(written_df.drop("shard", "slot")) == sorted_rows(
        docs.drop("shard", "slot")
    )
    assert written_df.select("doc_id", "shard").distinct().count() == len(
        {doc_id for doc_id, _ in rows}
    )


def test_query_returns_each_document_once(spark, table_sets, tmp_path):
    sharded_df = document_shards(spark, table_sets["medium"], str(tmp_path / "shards"))
    expected = [
        (row["doc_id"], len(row["text"].encode()))
        for row in load_rows(table_sets["medium"], "documents")
    ]
    assert sorted_rows(sharded_df.select("doc_id", "n_bytes")) == sorted_rows(expected)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 64
