"""Word tokenization and hashing. Text is split on ASCII whitespace, and only ASCII letters are lowercased."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    PrefixHashes,
    bytes_and_offsets,
    lengths_to_offsets,
    mix64,
)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize non-null texts and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    ]
    return (words if is_word.all() else words.filter(is_word)), np.diff(offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    data, offsets = bytes_and_offsets(words)
    return mix64(
        PrefixHashes(data).between(offsets[:-1], offsets[1:])
        + np.diff(offsets).view(np.uint64)
    )
