"""Tests for template-based benchmark contamination detection. The items and documents are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from riskloom.llm.characters import character_tables
from riskloom.llm.decontamination import decontaminate, find_contamination
from riskloom.llm.queries import benchmark_contamination
from riskloom.llm.templates import tokenize
from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    random_text,
    sorted_rows,
    with_clashing_columns,
)
from tests.support import load_rows, table

ITEM_SCHEMA = "item_id bigint, text string"
TEMPLATE = "{} walks {} to meet {} and pays {} for lunch. Then {} walks {} with {}. How far does {} walk?"
QUESTION = TEMPLATE.format(
    "Alice", "3 km", "Bob", "$12.50", "Alice", "two km", "Bob", "Alice"
)
FACT = "The longest river of the northern land rises in the hills and flows slowly past seven old mills into the sea"
BENCHMARK = [
    *enumerate(
        [
            QUESTION,
            FACT,
            "Name the capital of the moon",
            "17 + 25 - 3 * 8 / 2 = 30",
            "Yes or no",
        ],
        1,
    )
]
APPLES_TEMPLATE = (
    "{} picks {} apples and gives {} of them to {}. How many apples has {} left?"
)
BENCHMARK.append(
    (
        6,
        APPLES_TEMPLATE.format(
            "Anna Maria Rossi",
            "two hundred",
            "forty-two",
            "Jean-Luc",
            "Anna Maria Rossi",
        ),
    )
)
LONG_SLOT_VALUES = [
    "Mary Ann",
    "twenty-five miles",
    "Ravi Shah",
    "€3 million",
    "Mary Ann",
    "sixty-one miles",
    "Ravi Shah",
]

# Each case is (passage, expected item ID or None, expected reparameterised flag).
CASES = {
    "verbatim": (QUESTION, 1, False),
    "upper case": (QUESTION.upper(), 1, False),
    "other spacing": (QUESTION.lower().replace(" ", " ,\n "), 1, False),
    "new values": (
        TEMPLATE.format(
            "Zoë", "7.5 miles", "Ravi", "€8", "Zoë", "40 miles", "Ravi", "Zoë"
        ),
        1,
        True,
    ),
    "one name becomes several": (
        TEMPLATE.format("Zoë", "7 m", "Ravi", "$8", "Ines", "4 m", "Omar", "Li"),
        None,
        False,
    ),
    "two names become one": (
        TEMPLATE.format("Zoë", "7 m", "Zoë", "$8", "Zoë", "4 m", "Zoë", "Zoë"),
        None,
        False,
    ),
    "units disagree": (
        TEMPLATE.format("Zoë", "7 kg", "Ravi", "$8", "Zoë", "4 days", "Ravi", "Zoë"),
        None,
        False,
    ),
    "longer values": (TEMPLATE.format(*LONG_SLOT_VALUES, "Mary Ann"), 1, True),
    "shorter values": (APPLES_TEMPLATE.format("Tom", "90", "7", "Uma", "Tom"), 6, True),
    "long values unchanged": (BENCHMARK[5][1], 6, False),
    "long values in lower case": (BENCHMARK[5][1].lower(), 6, False),
    "long names that differ in a word": (
        TEMPLATE.format(*LONG_SLOT_VALUES, "Mary Jane"),
        None,
        False,
    ),
    "names that share a word": (
        APPLES_TEMPLATE.format("Tom Lee", "90", "7", "Uma Lee", "Tom Lee"),
        6,
        True,
    ),
    "after a heading": (
        APPLES_TEMPLATE.format(
            "Exercise Li Na Wu", "one hundred", "sixty-one", "Bo Yi", "Li Na Wu"
        ),
        6,
        True,
    ),
    "most of an item": (" ".join(FACT.split()[3:18]), 2, False),
    "an inserted word": (FACT.replace("and flows", "and then flows"), 2, False),
    "a common phrase": (" ".join(FACT.split()[:9]), None, False),
    "a short item": (BENCHMARK[2][1], 3, False),
    "the same sum": (BENCHMARK[3][1], 4, False),
    "any six numbers": ("1 2 3 4 5 6", None, False),
    "too short an item": (BENCHMARK[4][1], None, False),
}


@pytest.fixture(scope="module")
def findings(spark):
    rng = random.Random(0)
    rows = [
        (n, f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}")
        for n, (passage, *_) in enumerate(CASES.values())
    ]
    results = find_contamination(
        corpus(spark, rows), table(spark, BENCHMARK, ITEM_SCHEMA)
    ).orderBy("doc_id")
    return dict(zip(CASES, results.collect(), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_classifies_injected_passage(findings, case):
    result, (_, item_id, reparameterised) = findings[case], CASES[case]
    assert result.contaminated == (item_id is not None)
    assert not result.contaminated or (result.item_id, result.reparameterised) == (
        item_id,
        reparameterised,
    )
    assert result.n_items == result.contaminated and result.coverage <= 1


def test_coverage_counts_item_tokens_regardless_of_slot_values(findings):
    assert {
        findings[case].coverage
        for case in ("longer values", "shorter values", "long values unchanged")
    } == {1}
    assert (
        findings["shorter values"].matched_tokens
        == findings["long values unchanged"].matched_tokens
        == 24
    )


def test_tokenizes_words_numbers_symbols_and_ideographs():
    tokens = tokenize(
        pa.array(["It’s 1,234.5km…(50%)", "", "IT S 1,234.5 KM 50 %", "汉字 x"]),
        character_tables(),
    )
    assert (
        tokens.offsets.tolist() == [0, 6, 6, 12, 15]
        and tokens.values[:6].tolist() == tokens.values[6:12].tolist()
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_documents_and_items(spark):
    words = FACT.split()
    clean_rows = [
        *edge_case_rows(),
        (30, " ".join(words[:10])),
        (31, " ".join(words[10:])),
    ]
    contaminated_rows = [
        (7, FACT),
        (7, FACT),
        (None, FACT),
        (40, f"{random_text(random.Random(1), 80_000)} {QUESTION} {FACT}"),
    ]
    ordered_docs = table(
        spark, clean_rows + contaminated_rows, "doc_id bigint, text string"
    ).coalesce(1)
    docs = with_clashing_columns(ordered_docs, "item_id", "window")
    items = [*BENCHMARK, *BENCHMARK, (9, FACT), (10, None), (11, "")]
    benchmark = with_clashing_columns(table(spark, items, ITEM_SCHEMA), "doc_id")
    results = find_contamination(docs, benchmark).collect()
    assert len(results) == len(clean_rows + contaminated_rows)
    flagged = sorted_rows(
        (row.doc_id, row.n_items, row.item_id, row.coverage)
        for row in results
        if row.contaminated
    )
    assert flagged == [
        (40, 3, 1, 1.0),
        (7, 2, 2, 1.0),
        (7, 2, 2, 1.0),
        (None, 2, 2, 1.0),
    ]
    assert sorted_rows(decontaminate(docs, benchmark)) == sorted_rows(
        (*row, *docs.first()[2:]) for row in clean_rows
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            corpus(spark, []), table(spark, BENCHMARK, ITEM_SCHEMA)
        ).count()
        == 0
    )
    results = find_contamination(
        corpus(spark, [(1, FACT)]), table(spark, [], ITEM_SCHEMA)
    )
    assert sorted_rows(results) == [(1, False, 0, None, 0, 0.0, False)]


def test_query_flags_only_documents_containing_benchmark_items(spark, table_sets):
    items = [
        row["text"].lower() for row in load_rows(table_sets["medium"], "benchmark")
    ]
    docs = load_rows(table_sets["medium"], "documents")
    expected = {
        row["doc_id"]: any(item in row["text"].lower() for item in items)
        for row in docs
    }
    assert (
        dict(
            benchmark_contamination(spark, table_sets["medium"])[
                "doc_id", "contaminated"
            ].collect()
        )
        == expected
    )
    assert any(expected.values())
