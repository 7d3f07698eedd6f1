"""Check significance tests against row-level reference implementations of the textbook formulas."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import rates, significance
from riskloom.plans.balances.risk import adjacent_bin_z_test, band_chi_square
from riskloom.plans.campaigns.reports import attribute_chi_square_screen
from riskloom.plans.scores.reports import (
    dunn_bin_pairs,
    kruskal_wallis_bins,
    significant_bin_pairs,
)
from riskloom.plans.terms import DEFAULT_OUTCOME
from tests.support import (
    close_to,
    load_rows,
    collect_sorted_rows,
    table,
    load_valid_scores,
)

ALL_DATASETS = pytest.mark.parametrize(
    "tables", ["medium", "odd", "uniform", "empty"], indirect=True
)


def zero_tiny_p_value(p: float) -> float:
    return 0.0 if p < 1e-300 else p


def normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square upper-tail probability using the finite series for integer degrees of freedom."""
    if statistic == 0:
        return 1.0
    half = statistic / 2
    powers = [dof / 2 - step for step in range(1, dof // 2 + 1)]
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return series + (math.erfc(math.sqrt(half)) if dof % 2 else 0)


def reference_chi_square_test(pairs: list[tuple]) -> tuple[dict, tuple]:
    """Return the observed and expected counts per cell, and a (statistic, degrees of freedom, p-value) tuple."""
    cells = Counter(pairs)
    row_totals = Counter(a for a, _ in pairs)
    col_totals = Counter(b for _, b in pairs)
    counts = {
        (a, b): (cells[a, b], row_totals[a] * col_totals[b] / len(pairs))
        for a, b in product(row_totals, col_totals)
    }
    dof = (len(row_totals) - 1) * (len(col_totals) - 1) if pairs else 0
    if dof == 0:
        return counts, (0.0, 0, 1.0)
    yates_correction = 0.5 if dof == 1 else 0
    statistic = sum(
        max(abs(observed - expected) - yates_correction, 0) ** 2 / expected
        for observed, expected in counts.values()
    )
    return counts, (statistic, dof, zero_tiny_p_value(chi_square_tail(statistic, dof)))


def upper_edge(balance: int | None) -> int | None:
    return (
        math.ceil(balance / 100) * 100
        if balance is not None and -1700 < balance <= 500
        else None
    )


def test_rates_odds_ratios_and_chi_square_match_worked_example(spark):
    bands = [(1, 137, 2646), (2, 17, 2777), (3, 12, 2781), (4, 2, 2790)]
    observed_df = table(spark, bands, "band int, yes bigint, no bigint")
    result_df = significance.chi_square_test(
        significance.add_expected_counts(observed_df, ["yes", "no"]), ["yes", "no"]
    )
    assert tuple(result_df.first()) == close_to(
        (11_162, 294.917106, 3, 1.25262e-63), rel=1e-6
    )

    cells = [
        (band, flag, n) for band, yes, no in bands for flag, n in ((1, yes), (0, no))
    ]
    counts_df = table(spark, cells, "balance int, in_default int, n bigint")
    report = sorted(
        rates.compare_odds(
            rates.band_rates(counts_df, DEFAULT_OUTCOME, "balance", [2, 3, 4]),
            DEFAULT_OUTCOME,
        ).collect()
    )
    assert [row.default_pct for row in report] == pytest.approx(
        [4.922745, 0.608447, 0.429646, 0.071633], abs=1e-6
    )
    assert [row.odds_ratio_to_next for row in report] == pytest.approx(
        [8.457805, 1.418707, 6.019417, None]
    )


@pytest.mark.parametrize("cells", [[(12, 5), (7, 9)], [(5, 5), (5, 6)]])
def test_chi_square_applies_continuity_correction_to_2x2_table(spark, cells):
    pairs = [
        (row, column)
        for row, counts in enumerate(cells)
        for column, n in enumerate(counts)
        for _ in range(n)
    ]
    observed_df = significance.add_expected_counts(
        table(spark, cells, "a bigint, b bigint"), ["a", "b"]
    )
    assert significance.chi_square_test(observed_df, ["a", "b"]).first()[
        1:
    ] == close_to(reference_chi_square_test(pairs)[1])


@ALL_DATASETS
def test_band_chi_square(spark, tables):
    contacts = [
        row for row in load_rows(tables, "contacts") if row["balance"] is not None
    ]
    quartiles = (
        np.percentile([row["balance"] for row in contacts], [25, 50, 75])
        if contacts
        else []
    )
    cells, result = reference_chi_square_test(
        [
            (bisect_right(quartiles, row["balance"]) + 1, row["in_default"])
            for row in contacts
        ]
    )
    expected = [
        close_to((*cell, *counts, *result)) for cell, counts in sorted(cells.items())
    ]
    assert collect_sorted_rows(band_chi_square(spark, tables)) == expected


@ALL_DATASETS
def test_attribute_chi_square_screen(spark, tables):
    contacts = load_rows(tables, "contacts")
    results = attribute_chi_square_screen(spark, tables).collect()
    assert len({(row.attribute, row.outcome) for row in results}) == len(results) == 16
    for attribute, outcome, *actual in results:
        pairs = [
            (row[attribute], row[outcome])
            for row in contacts
            if row[attribute] is not None
        ]
        assert actual == close_to([len(pairs), *reference_chi_square_test(pairs)[1]])


@ALL_DATASETS
def test_adjacent_bin_z_test(spark, tables):
    contacts = load_rows(tables, "contacts")
    bin_counts = Counter(upper_edge(row["balance"]) for row in contacts)
    default_counts = Counter(
        upper_edge(row["balance"]) for row in contacts if row["in_default"]
    )
    expected = []
    for edge in range(-1600, 500, 100):
        n1 = bin_counts[edge]
        d1 = default_counts[edge]
        n2 = bin_counts[edge + 100]
        d2 = default_counts[edge + 100]
        z = p = None
        if n1 and n2 and 0 < d1 + d2 < n1 + n2:
            pooled_rate = (d1 + d2) / (n1 + n2)
            z = (d1 / n1 - d2 / n2) / math.sqrt(
                pooled_rate * (1 - pooled_rate) * (1 / n1 + 1 / n2)
            )
            p = zero_tiny_p_value(normal_tail(z))
        expected.append(close_to((edge, n1, d1, n2, d2, z, p)))
    assert collect_sorted_rows(adjacent_bin_z_test(spark, tables)) == expected


def test_rank_tests_with_ties_match_worked_example(spark):
    df = table(
        spark,
        [*zip("aaabbbc", [1, 2, 2, 2, 3, 4, 0], strict=True), ("a", None)],
        "team string, value int",
    )
    rank_sums = significance.compute_rank_sums(df, "value", "team", ["a", "b"])
    assert significance.kruskal_wallis(rank_sums).first().h == pytest.approx(2.634409)
    assert [
        row.z for row in significance.dunn_test(rank_sums, "team").collect()
    ] == pytest.approx([1.623086])


@pytest.mark.usefixtures("as_if_large")
def test_rank_tests_across_balance_bins(spark, tables):
    scores = pd.DataFrame(
        [
            (upper_edge(row["balance"]), row["probability"])
            for row in load_valid_scores(tables)
        ]
    ).dropna()
    n = len(scores)
    bins = scores[1].rank().groupby(scores[0]).agg(["size", "mean"])
    tie_term = sum(size**3 - size for size in Counter(scores[1]).values())

    h = (
        12 / (n * (n + 1)) * (bins["size"] * bins["mean"] ** 2).sum() - 3 * (n + 1)
    ) / (1 - tie_term / (n**3 - n))
    expected_kruskal = (
        n,
        len(bins),
        h,
        zero_tiny_p_value(chi_square_tail(h, len(bins) - 1)),
    )
    assert collect_sorted_rows(kruskal_wallis_bins(spark, tables)) == [
        close_to(expected_kruskal, rel=1e-8)
    ]

    expected_pairs = []
    for (a, n_a, mean_a), (b, n_b, mean_b) in combinations(bins.itertuples(), 2):
        z = abs(mean_a - mean_b) / math.sqrt(
            (n * (n + 1) / 12 - tie_term / (12 * (n - 1))) * (1 / n_a + 1 / n_b)
        )
        p = zero_tiny_p_value(min(1.0, normal_tail(z) * math.comb(len(bins), 2)))
        expected_pairs.append(close_to((a, b, n_a, n_b, z, p, p < 0.05), rel=1e-8))
    assert collect_sorted_rows(dunn_bin_pairs(spark, tables)) == expected_pairs
    assert collect_sorted_rows(significant_bin_pairs(spark, tables)) == [
        pair[:-1] for pair in expected_pairs if pair[-1]
    ]


def test_rank_tests_return_null_for_constant_or_empty_scores(spark, table_sets):
    assert collect_sorted_rows(kruskal_wallis_bins(spark, table_sets["uniform"])) == [
        (23, 6, None, None)
    ]
    assert [
        row[4:]
        for row in collect_sorted_rows(dunn_bin_pairs(spark, table_sets["uniform"]))
    ] == [(None, None, None)] * 15
    assert collect_sorted_rows(kruskal_wallis_bins(spark, table_sets["empty"])) == [
        (0, 0, None, None)
    ]
    assert collect_sorted_rows(dunn_bin_pairs(spark, table_sets["empty"])) == []
