"""Tests for sequence packing: ids match the tokenizer, each token is in exactly one piece, and cuts minimize cost."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.packing import (
    PackingRules,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from riskloom.llm.queries import packed_pieces, tokenizer_path
from riskloom.llm.tokenizer import BytePairEncoder
from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    random_text,
    sorted_rows,
    with_clashing_columns,
)
from tests.support import load_rows

TRICKY_PARTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\0",
    "'s",
    "a",
    "é",
    "1",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return BytePairEncoder(tokenizer.to_str())


def encode_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_documents(pieces, capacity: int) -> list[tuple]:
    """Reassemble documents in sequence order, asserting that pieces are contiguous and within capacity."""
    documents = []
    for _, sequence in groupby(
        pieces.orderBy("sequence_id", "offset").collect(),
        key=lambda piece: piece.sequence_id,
    ):
        offset = 0
        for piece in sequence:
            if piece.start == 0:
                documents.append((piece.doc_id, piece.doc_tokens, []))
            doc_id, _, ids = documents[-1]
            assert (piece.doc_id, piece.start, piece.offset) == (
                doc_id,
                len(ids),
                offset,
            )
            assert 4 * piece.length == len(piece.ids)
            ids += np.frombuffer(piece.ids, "<u4").tolist()
            offset += piece.length
        assert offset <= capacity
    assert all(n_tokens == len(ids) for _, n_tokens, ids in documents)
    return [(doc_id, ids) for doc_id, _, ids in documents]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TRICKY_PARTS) | st.text(max_size=4), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [encode_token_ids(tokenizer, text) for text in texts]


def test_encodes_very_long_words_and_whitespace_runs(tokenizer, encoder):
    text = f"a {'xy' * 20_000} \0 separator\1{' ' * 50_000}b"
    assert encoder.encode(pa.array([text]))[0].tolist() == encode_token_ids(
        tokenizer, text
    )


def test_rejects_unsupported_tokenizer(tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(
            tokenizer.to_str().replace(
                '"normalizer":null', '"normalizer":{"type":"NFC"}'
            )
        )


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_cuts_minimize_cost(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(
        zip(positions, [0, *[penalty for _, penalty in steps]], strict=True)
    )

    def compute_cost(cuts) -> float:
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else float("inf")
            for a, b in pairwise(cuts)
        )

    interior_cuts = [
        subset
        for size in range(len(steps))
        for subset in combinations(positions[1:-1], size)
    ]
    candidates = [[0, *subset, positions[-1]] for subset in interior_cuts]
    actual = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert actual in candidates and compute_cost(actual) == min(
        map(compute_cost, candidates)
    )


def test_packing_preserves_order_across_ranges_and_is_deterministic(spark, tokenizer):
    rng = random.Random(0)
    rows = [
        (doc_id, random_text(rng, rng.randint(0, 120)))
        for doc_id in rng.sample(range(-(10**15), 10**15), 300)
    ]
    runs = [
        pack_documents(
            corpus(spark, rows, n_partitions), tokenizer_path(), PackingRules(128), 50
        )
        for n_partitions in (2, 5)
    ]
    assert unpack_documents(runs[0], 128) == [
        (doc_id, [*encode_token_ids(tokenizer, text), 0])
        for doc_id, text in sorted(rows)
    ]
    assert runs[0].selectExpr("shiftright(sequence_id, 32)").distinct().count() == 6
    assert sorted_rows(runs[0]) == sorted_rows(runs[1])


def test_edge_case_rows_round_trip(spark, tokenizer):
    rows = [*edge_case_rows(), (20, "no full stop " * 2000)]
    pieces = pack_documents(
        with_clashing_columns(corpus(spark, rows)), tokenizer_path(), docs_per_range=4
    )
    expected = [
        (doc_id, [*encode_token_ids(tokenizer, text), 0]) for doc_id, text in rows
    ]
    assert sorted_rows(unpack_documents(pieces, 1024)) == sorted_rows(expected)


def test_cuts_prefer_document_then_sentence_boundaries(spark, tokenizer):
    texts = [
        "One two three. Four five six.",
        "Red green. Blue pink. Black white.",
        "A b c d e. F g h i j. K l.",
    ]
    rows = list(enumerate(texts))
    pieces = pack_documents(
        corpus(spark, rows), tokenizer_path(), PackingRules(capacity=12, end_id=50256)
    )
    sequences = (
        assemble_sequences(pieces, 12, pad_id=62).orderBy("sequence_id").collect()
    )
    assert [tokenizer.decode(np.frombuffer(row.ids, "<u4")) for row in sequences] == [
        "One two three. Four five six.___",
        "Red green. Blue pink. Black white.__",
        "A b c d e. F g h i j.",
        " K l.________",
    ]


def test_empty_corpus_returns_no_pieces(spark):
    assert pack_documents(corpus(spark, []), tokenizer_path()).count() == 0


def test_query_packs_efficiently_with_valid_checksums(spark, table_sets, tokenizer):
    ids_by_doc = {
        row["doc_id"]: [*encode_token_ids(tokenizer, row["text"]), 0]
        for row in load_rows(table_sets["small"], "documents")
    }
    pieces = packed_pieces(spark, table_sets["small"]).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert (
        n_tokens
        == sum(map(len, ids_by_doc.values()))
        > 0.97 * 1024 * len({piece.sequence_id for piece in pieces})
    )
