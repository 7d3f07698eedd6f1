"""Fast encoding for byte-level BPE tokenizers stored in the ``tokenizers`` library's JSON format.

These tokenizers never merge across the space before a word, so texts are split there and each distinct piece is
encoded once, using ``tiktoken`` with the same vocabulary. The token ids match those produced by ``tokenizers``.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from riskloom.llm.arrays import to_list_array, bytes_and_offsets, lengths_to_offsets

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Cannot occur inside a piece, because texts are split at the space it contains.
_SEPARATOR = "\0 separator\1"
# tiktoken's regex engine can overflow its stack on very long pieces.
_MAX_FAST_PIECE_LENGTH = 2**14


class BytePairEncoder:
    """Encodes batches of texts. Special tokens are never added, but are recognised if they appear in a text."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard = (
            pre_tokenizer.get("use_regex")
            and not pre_tokenizer.get("add_prefix_space")
            and not config["normalizer"]
        )
        if not (
            config["model"]["type"] == "BPE"
            and pre_tokenizer.get("type") == "ByteLevel"
            and is_standard
        ):
            raise ValueError(
                "Only byte-level BPE tokenizers with the standard split and no normaliser are supported"
            )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = _byte_alphabet()
        vocabulary = config["model"]["vocab"].items()
        ranks = {
            text.translate(alphabet).encode("latin-1"): rank
            for text, rank in vocabulary
            if text not in special_tokens
        }
        self.size = 1 + max(*ranks.values(), *special_tokens.values())
        self.token_bytes = {rank: content for content, rank in ranks.items()}
        self._fast = tiktoken.Encoding(
            "pieces",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens | {_SEPARATOR: self.size},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of non-null texts, and each text's start offset followed by the total count."""
        data, offsets = bytes_and_offsets(texts)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        next_bytes = data[spaces + 1]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            spaces[
                (next_bytes > 0x20) & ~np.isin(next_bytes, _MULTIBYTE_SPACE_LEAD_BYTES)
            ]
        ] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        dict_encoded = pc.dictionary_encode(pieces)
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        token_offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        return (
            ids.flatten().to_numpy(),
            token_offsets[np.searchsorted(boundaries, offsets)],
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        if pc.binary_length(pieces).to_numpy().max(initial=0) > _MAX_FAST_PIECE_LENGTH:
            return pa.array(
                map(self._encode_piece, pieces.to_pylist()), pa.list_(pa.uint32())
            )
        joined = _SEPARATOR.encode().join([*pieces.to_pylist(), b""]).decode()
        ids = self._fast.encode_to_numpy(joined, allowed_special="all")
        is_separator = ids == self.size
        return to_list_array(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )

    def _encode_piece(self, piece: bytes) -> list[int]:
        text = piece.decode()
        if len(piece) > _MAX_FAST_PIECE_LENGTH:
            return self._general.encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special="all")

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points from 256 up to the bytes they represent. Printable bytes represent themselves."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=256))
