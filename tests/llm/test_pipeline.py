"""Tests for the pipeline, using a corpus with an injected test case for each stage."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from riskloom.llm.queries import tokenizer_path
from tests.llm.corpora import corpus, edge_case_rows, random_text, with_clashing_columns
from tests.support import table

RNG = random.Random(0)
ITEM = random_text(RNG, 20)
PASSAGE = random_text(RNG, 60)
ORIGINAL = random_text(RNG, 300)
CLEAN_DOCS = {doc_id: random_text(RNG, 100 + 20 * doc_id) for doc_id in range(20)}
SURROUNDING_TEXT = {
    60: (random_text(RNG, 80) + " (", ") " + random_text(RNG, 80)),
    61: (random_text(RNG, 80) + " [", "] " + random_text(RNG, 80)),
}
INJECTED_DOCS = {
    40: None,
    41: random_text(RNG, 90).replace(" ", "$$$ "),
    50: ORIGINAL,
    51: ORIGINAL,
    52: ORIGINAL + " And a few more words.",
    **{doc_id: PASSAGE.join(context) for doc_id, context in SURROUNDING_TEXT.items()},
    62: PASSAGE,
    70: f"{random_text(RNG, 80)} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    documents = table(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    documents.write.parquet(str(path / "documents.parquet"))
    table(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_packed_tokens_decode_to_cleaned_documents(spark, folder):
    ids_by_doc = {}
    for piece in run(spark, folder).orderBy("sequence_id", "offset").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = (
        CLEAN_DOCS
        | {50: ORIGINAL}
        | {doc_id: "".join(context) for doc_id, context in SURROUNDING_TEXT.items()}
    )
    assert {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    ("stage", "kept"),
    list(zip([stage for _, stage in STAGES], [9, 13, 13, 16], strict=False)),
)
def test_filter_stage_preserves_schema_on_edge_case_and_empty_input(
    spark, folder, stage, kept
):
    docs = with_clashing_columns(
        corpus(spark, edge_case_rows()),
        "kept",
        "n_removed",
        "spans",
        "contaminated",
        "leader",
    )
    for input_df, expected_count in ((docs, kept), (docs.limit(0), 0)):
        result = stage(spark, input_df, folder)
        assert result.dtypes == docs.dtypes and len(result.collect()) == expected_count
