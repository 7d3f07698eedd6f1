"""Tests that each report with an equivalent SQL file returns the same rows as that query in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.catalogue import entry_points, equivalent_sql
from tests.support import assert_matches_sql

REPORTS = {
    name: report for name, report in entry_points().items() if equivalent_sql(report)
}


@pytest.fixture(scope="module", params=["small", "odd", "extreme", "uniform", "empty"])
def computed(request, spark, table_sets):
    """Yield the input tables and a future for each selected report. Reports run concurrently to save time."""
    tables = table_sets[request.param]
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    report_names = [case["name"] for case in cases if case["computed"] == request.param]

    def run_report(name: str):
        return REPORTS[name](spark, tables).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield tables, {name: pool.submit(run_report, name) for name in report_names}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_equivalent_sql(computed, name):
    tables, futures = computed
    assert_matches_sql(futures[name].result(), REPORTS[name], tables)
