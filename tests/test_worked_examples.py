"""Tests that check reports on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from riskloom.catalogue import entry_points
from riskloom.sources.outputs import OutputStore
from tests.samples import contact, make_message, raw_contact, write_tables
from tests.support import close_to, is_held_out, collect_sorted_rows

REPORTS = entry_points()
WEEKS = [date(2025, 1, 13), date(2025, 1, 20), date(2025, 1, 27)]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        REPORTS[name](spark, write_tables(tmp_path, **tables))
    )


def make_contacts_with_balances(*balances: int | None, **overrides) -> list[dict]:
    return [
        contact(customer_id, balance=balance, **overrides)
        for customer_id, balance in enumerate(balances)
    ]


def make_scores(*probabilities: float | None, balance: int = 0) -> list[dict]:
    return [
        {"id": customer_id, "balance": balance, "probability": p}
        for customer_id, p in enumerate(probabilities)
    ]


def test_already_known_contacts(report):
    existing_contacts = [contact(4), contact(9), contact(5, loan=1, job=None)]
    feed = [
        make_message(1, 9),
        make_message(1, 9),
        make_message(2, None, loan="YES", job=None),
        make_message(3, 4, job="Management"),
    ]
    actual = report(
        "already_known_contacts", contacts=existing_contacts, contact_feed=feed
    )
    assert actual == [(1, 9, 2, 4, True), (2, None, 1, 5, False)]


def test_customer_dummies(report):
    contacts = [
        contact(1, age=29, job="admin.", marital="divorced", education="primary"),
        contact(2, age=30, job="retired", marital="single", education=None),
        contact(3, age=99, job="Retired", marital="", education="tertiary"),
    ]
    expected = [
        (1, None, None, None, None, 9),
        (2, 0, 5, 7, None, 9),
        (3, 3, 4, 6, 8, 9),
    ]
    assert report("customer_dummies", contacts=contacts) == expected


def test_delivery_comparison(report):
    feed = [
        make_message(
            1, 1, balance=0, in_default="Yes", changed_at=datetime(2025, 1, 5, 23, 59)
        ),
        make_message(2, 2, balance=100, changed_at=datetime(2025, 1, 6)),
        *[make_message(3, 3, week=1, balance=None, changed_at=None)] * 2,
        make_message(4, 4, week=2, balance=7, in_default="yes"),
    ]
    assert report("delivery_comparison", contact_feed=feed) == [
        (WEEKS[0], 2, 1, 25, 50, 75, 50, None),
        (WEEKS[1], 1, 0, None, None, None, 0, -100),
        (WEEKS[2], 1, 0, 7, 7, 7, 100, None),
    ]


def test_delivery_stability(report):
    stable_messages = [make_message(i, i, balance=10 * i) for i in range(4)]
    drifted_messages = [make_message(i, i, week=1, balance=-5) for i in range(4, 10)]
    expected_psi = (13 / 16 - 1 / 4) * math.log(13 / 4) + 3 * (
        1 / 16 - 1 / 4
    ) * math.log(1 / 4)
    actual = report(
        "delivery_stability",
        contacts=make_contacts_with_balances(0, 10, 20, 30),
        contact_feed=stable_messages + drifted_messages,
    )
    assert actual == close_to(
        [(WEEKS[0], 1, 1, 1, 1, 0.0), (WEEKS[1], 6, 0, 0, 0, expected_psi)]
    )


def test_key_violations(report):
    raw_contacts = [*map(raw_contact, (1, 2, 2, 3, 3, None)), raw_contact(3, age=None)]
    expected = [(None, "absent", 1, 1), (2, "repeated", 2, 1), (3, "repeated", 3, 2)]
    assert report("key_violations", contacts_raw=raw_contacts) == expected


def test_job_band_risk(report):
    contacts = [
        *make_contacts_with_balances(10, 20, 30, 40, None),
        contact(7, job=" Management", balance=50, in_default=1),
    ]
    assert report(
        "job_band_risk", contacts=[*contacts, contact(8, job=""), contact(9, job=None)]
    ) == [
        ("", 4, 100, 100, 1, 0, 0),
        ("management", 1, 10, 10, 1, 0, 0),
        ("management", 2, 20, 20, 1, 0, 0),
        ("management", 3, 30, 30, 1, 0, 0),
        ("management", 4, 40, 50, 2, 1, 50),
    ]


def test_box_statistics(report):
    contacts = [
        *make_contacts_with_balances(-20, 10, 20, 30, 61, age=None),
        contact(9, in_default=1, loan=1, age=33, balance=None),
    ]
    assert report("box_statistics", contacts=contacts) == [
        ("age", "deposit", 0, 1, 33, 33, 33, 33, 33, 0),
        ("age", "housing", 0, 1, 33, 33, 33, 33, 33, 0),
        ("age", "loan", 1, 1, 33, 33, 33, 33, 33, 0),
        ("balance", "in_default", 0, 5, 10, 20, 30, -20, 30, 1),
    ]


def test_score_calibration(report):
    contacts = [
        contact(customer_id, in_default=int(customer_id in (1, 3)))
        for customer_id in range(5)
    ]
    actual = report(
        "score_calibration",
        contacts=contacts,
        risk_scores=make_scores(0.0, 0.04, 0.05, 1.0, None, 0.5),
    )
    assert actual == close_to(
        [
            (0, 2, 1, 50.0, 2.0, 48.0),
            (1, 1, 0, 0.0, 5.0, -5.0),
            (19, 1, 1, 100.0, 100.0, 0.0),
        ]
    )


def test_probability_by_balance(report):
    assert report(
        "probability_by_balance",
        risk_scores=make_scores(0.25, 0.75, None, 1.5, balance=-3),
    ) == [(-3, 2, 0.5)]


def test_balance_value_counts(report):
    actual = report(
        "balance_value_counts",
        contacts=make_contacts_with_balances(5, 0, 0, -2, None, None, None),
    )
    assert actual == [(-2, 1, 2), (0, 2, 1), (5, 1, 3)]


def test_balance_outlier_flags(report):
    actual = report(
        "balance_outlier_flags",
        contacts=make_contacts_with_balances(-20, 10, 20, 30, 61, None),
    )
    assert [flag for _, _, flag in actual] == [False, False, False, False, True, None]


def test_outlier_composition_report(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        contacts=make_contacts_with_balances(*[0] * 20, 100, 200, 300, 1000, None),
    )
    summary = (4, 400.0, math.sqrt(500_000 / 3), 100, 175.0, 250.0, 475.0, 1000)
    actual = collect_sorted_rows(
        REPORTS["outlier_composition_report"](spark, tables, str(tmp_path / "output"))
    )
    assert actual == close_to(
        [(1, 100.0, 400.0, 3, *summary), (3, 700.0, 1000.0, 1, *summary)]
    )
    outputs = OutputStore(spark, str(tmp_path / "output"))
    assert outputs.read("balance_outlier_summary").first().outlier_pct == close_to(
        100 * 4 / 24
    )
    statistics_df = outputs.read("outlier_statistics").filter("column_name = 'balance'")
    assert collect_sorted_rows(statistics_df) == close_to([("balance", *summary)])
    assert {
        row.n_filled for row in outputs.read("outlier_column_profile").collect()
    } == {4}


def test_fill_rule_backtest(report):
    held_out_id = next(filter(is_held_out, range(100)))
    training_rows = [raw_contact(None, age=age) for age in (30, 31, 44)]
    held_out_rows = [
        raw_contact(held_out_id, age=31, education=None),
        raw_contact(held_out_id, age=30, job="MANAGEMENT", housing="yes"),
    ]
    assert report("fill_rule_backtest", contacts_raw=training_rows + held_out_rows) == [
        ("age_mean", 2, 1, 0, 4),
        ("age_median", 2, 1, 1, 0),
        ("education_mode", 1, 0, 0, None),
        ("housing_mode", 2, 1, 0, None),
        ("in_default_mode", 2, 1, 1, None),
        ("marital_mode", 2, 1, 1, None),
    ]
