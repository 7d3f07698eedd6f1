"""Tests for change point detection against a brute-force search using exact fractions."""

from __future__ import annotations

from itertools import pairwise
from statistics import fmean

import pytest

from riskloom.operators.change_points import Signal
from riskloom.plans.scores.analysis import SIGNALS
from riskloom.plans.scores.reports import score_change_point, score_change_segments
from tests.brute_force import candidate_gains
from tests.support import close_to, collect_sorted_rows, table, load_valid_scores

ALL_DATASETS = pytest.mark.parametrize(
    "tables", ["small", "odd", "extreme", "uniform", "empty"], indirect=True
)


def load_sorted_scores(tables: str) -> list[dict]:
    scores = [row for row in load_valid_scores(tables) if row["balance"] is not None]
    return sorted(scores, key=lambda row: (row["balance"], row["id"]))


def make_signal(spark, values: list[float]) -> Signal:
    return Signal(
        table(spark, list(enumerate(values)), "id int, value double"), ["value"], ["id"]
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.0] * 10 + [1.0] * 10, [(10, close_to(5.0))]),
        ([0.1] * 5 + [0.7] * 5 + [0.1] * 5, [(10, close_to(0.3))]),
        ([0.3] * 21, [(15, 0.0)]),
        ([0.0] * 5 + [1.0], []),
    ],
    ids=["step", "mirrored tie", "constant", "too short"],
)
def test_finds_best_break_in_simple_signals(spark, values, expected):
    assert (
        collect_sorted_rows(
            make_signal(spark, values)
            .best_breaks({"only": ["value"]})
            .select("rows_before", "gain")
        )
        == expected
    )


def test_segmentation_stops_when_no_segment_is_long_enough(spark):
    segments_df = make_signal(spark, [0.2] * 5 + [0.9] * 6).segmented(
        ["value"], breaks=3
    )
    assert [row[-1] for row in collect_sorted_rows(segments_df)] == [1] * 5 + [2] * 6


@ALL_DATASETS
@pytest.mark.usefixtures("as_if_large")
def test_score_change_point(spark, tables):
    scores, expected = load_sorted_scores(tables), []
    for name, columns in SIGNALS.items():
        for gain, split_index in sorted(candidate_gains(scores, columns))[-1:]:
            expected.append(
                close_to(
                    (name, split_index, float(gain), *scores[split_index].values())
                )
            )
    assert collect_sorted_rows(score_change_point(spark, tables)) == expected


@ALL_DATASETS
def test_score_change_segments(spark, tables):
    scores = load_sorted_scores(tables)
    boundaries = sorted({0, len(scores)})
    for _ in range(3):
        gains = [
            (gain, start + offset)
            for start, end in pairwise(boundaries)
            for gain, offset in candidate_gains(scores[start:end], ["probability"])
        ]
        boundaries = sorted(
            boundaries + [split_index for _, split_index in sorted(gains)[-1:]]
        )
    segments = [scores[start:end] for start, end in pairwise(boundaries)]
    assert collect_sorted_rows(score_change_segments(spark, tables)) == [
        close_to(
            (
                segment_no,
                len(rows),
                rows[0]["balance"],
                rows[-1]["balance"],
                fmean(r["probability"] for r in rows),
            )
        )
        for segment_no, rows in enumerate(segments, start=1)
    ]
