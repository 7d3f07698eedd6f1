"""Tests for language identification on synthetic languages and held-out documents."""

from __future__ import annotations

import random
import zlib
from statistics import fmean

import pytest

from riskloom.llm.language_id import fit_dictionaries, identify_languages
from riskloom.llm.queries import document_languages
from tests.llm.corpora import (
    corpus,
    random_words,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import load_rows, table

RNG = random.Random(0)
VOCABULARIES = {language: random_words(RNG, 300) for language in ("aa", "bb", "cc")}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def make_text_in_language(language: str, n_words: int, seed: int = -1) -> str:
    return " ".join(
        random.Random(f"{language}{seed}").choices(VOCABULARIES[language], k=n_words)
    )


def training_rows() -> list[tuple]:
    rows = [
        (n, make_text_in_language(language, 150, n), language)
        for n, language in enumerate([*VOCABULARIES] * 40)
    ]
    return rows + [
        (None, "123 ...", "digits"),
        (500, None, "nothing"),
        (501, "no label", None),
    ]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(table(spark, training_rows(), LABELLED_SCHEMA), excerpts=16)


def run_language_id(spark, texts: list, dictionaries: dict) -> list:
    return (
        identify_languages(corpus(spark, list(enumerate(texts))), dictionaries)
        .orderBy("doc_id")
        .collect()
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(spark, dictionaries):
    assert sorted(dictionaries) == sorted(VOCABULARIES)
    assert all(len(content.decode()) <= 16 * 513 for content in dictionaries.values())
    assert (
        fit_dictionaries(
            table(spark, training_rows()[::-1], LABELLED_SCHEMA).repartition(5),
            excerpts=16,
        )
        == dictionaries
    )


def test_fits_dictionary_when_all_rows_are_duplicates(spark):
    assert fit_dictionaries(
        table(spark, [(1, "Only text", "aa")] * 5000, LABELLED_SCHEMA), excerpts=2
    ) == {"aa": b"only text"}


def test_prediction_uses_full_text_and_ignores_case(spark, dictionaries):
    texts = [
        make_text_in_language("aa", 20),
        make_text_in_language("bb", 20).upper(),
        make_text_in_language("aa", 9000) + make_text_in_language("cc", 30_000),
    ]
    predictions = run_language_id(spark, texts, dictionaries)
    assert [(row.lang_pred, row.accepted) for row in predictions] == [
        ("aa", True),
        ("bb", True),
        ("cc", True),
    ]


def test_rejects_low_margin_and_breaks_ties_alphabetically(spark, dictionaries):
    [unknown_language] = run_language_id(
        spark, [" ".join(random_words(random.Random(1), 200, "αβγδεζηθ"))], dictionaries
    )
    assert unknown_language.lang_pred in VOCABULARIES and not unknown_language.accepted
    [tied] = run_language_id(
        spark,
        [make_text_in_language("aa", 50)],
        {"y": dictionaries["aa"], "x": dictionaries["aa"]},
    )
    assert tied[2:] == ("x", 0.5, 0, False)


def test_handles_texts_without_letters_and_fewer_than_two_languages(
    spark, dictionaries
):
    assert {
        row[2:] for row in run_language_id(spark, [None, "", "12 + 3 🙂"], dictionaries)
    } == {("und", 0, 0, False)}
    assert run_language_id(
        spark, ["word"], fit_dictionaries(table(spark, [], LABELLED_SCHEMA))
    )[0][2:] == ("und", 0, 0, False)
    assert run_language_id(spark, ["word"], {"aa": b"a"})[0][2:] == ("aa", 1, 1, True)
    assert run_language_id(spark, [], dictionaries) == []


def test_handles_edge_case_rows_and_column_name_collisions(spark, dictionaries):
    docs = with_clashing_columns(corpus(spark, edge_case_rows()), "score")
    predictions_df = identify_languages(docs, dictionaries)
    assert predictions_df.columns == [*docs.columns, "lang_pred", "margin", "accepted"]
    assert predictions_df.filter(
        "score BETWEEN 0 AND 1 AND key = 'my key'"
    ).count() == len(edge_case_rows())


def test_held_out_accuracy(spark, table_sets):
    labels = {
        row["doc_id"]: row["lang"]
        for row in load_rows(table_sets["medium"], "documents")
    }
    predictions = document_languages(spark, table_sets["medium"]).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        key: zlib.crc32(b"%d" % key) % 4 == 2 for key in labels
    }
    assert (
        fmean(
            row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
        )
        > 0.93
    )
