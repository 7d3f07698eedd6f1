"""Decode texts into code point arrays and classify characters with lookup tables."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import lengths_to_offsets

BREAK, SMALL, CAPITAL, DIGIT, IDEOGRAPH, UNIT_SIGN = range(6)
# Scripts from _FIRST_UNSPACED onward are written without spaces. Code points past the first two planes are ideographs.
_FIRST_UNSPACED, _LAST_LOOKED_UP = 0x2E80, 0x1FFFF
_CODE_POINTS = 0x110000

# Character type and lowercase lookup tables, indexed by code point.
CharacterTables = tuple[np.ndarray, np.ndarray]


@cache
def character_tables() -> CharacterTables:
    char_types = np.full(_CODE_POINTS, IDEOGRAPH, np.uint8)
    lowercase = np.arange(_CODE_POINTS, dtype=np.uint32)
    characters = list(map(chr, range(_LAST_LOOKED_UP + 1)))
    char_types[: len(characters)] = list(map(_classify_character, characters))
    lowercase[: len(characters)] = [
        ord(character.lower()[0]) for character in characters
    ]
    return char_types, lowercase


def decode(
    texts: pa.Array, tables: CharacterTables
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the character types, lowercase code points and separator offsets of non-null texts.

    The texts are concatenated with a space as the separator before, between and after them.
    """
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    return (
        tables[0][code_points],
        tables[1][code_points],
        lengths_to_offsets([len(string) + 1 for string in strings]),
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and ord(character) >= _FIRST_UNSPACED:
        return IDEOGRAPH
    if category[0] in "LM":
        return CAPITAL if category in ("Lu", "Lt") else SMALL
    if category == "Nd":
        return DIGIT
    return UNIT_SIGN if category == "Sc" or character in "%°" else BREAK
